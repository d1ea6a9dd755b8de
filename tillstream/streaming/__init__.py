"""Structured Streaming queries that take a stream and storage paths and resume from checkpoints."""
