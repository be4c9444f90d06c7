"""Incremental jobs: Structured Streaming sources feeding keyed tables per micro-batch."""
