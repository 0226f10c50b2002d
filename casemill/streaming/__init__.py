"""Structured Streaming jobs that update their tables incrementally and resume from checkpoints."""
