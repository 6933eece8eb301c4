"""Structured Streaming jobs: checkpointed ingests and running counts."""
