"""Structured Streaming jobs that keep results current as download batches arrive."""
