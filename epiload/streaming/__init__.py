"""Structured Streaming jobs: running counts, deduplication and delivery loads."""
