"""Readers: metadata exports, the live catalog, storage listings and commit logs."""
