"""Checkpointed incremental jobs over landing folders (Structured Streaming)."""
