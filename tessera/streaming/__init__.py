"""Incremental jobs: Structured Streaming queries and batch-by-batch merges."""
