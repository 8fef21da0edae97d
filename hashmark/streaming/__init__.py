"""Structured Streaming jobs that update tables incrementally as sensor readings arrive."""
