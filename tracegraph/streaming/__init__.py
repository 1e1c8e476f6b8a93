"""Structured Streaming jobs: the same operators applied per micro-batch."""
