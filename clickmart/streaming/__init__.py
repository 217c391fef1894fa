"""Structured Streaming jobs: file arrival, running counts and incremental loads."""
