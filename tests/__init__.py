"""Tests of the storage profiler."""
