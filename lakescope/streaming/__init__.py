"""Structured Streaming jobs that keep storage totals and table states current."""
