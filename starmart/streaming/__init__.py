"""Structured Streaming jobs that process the feed incrementally and resume from checkpoints."""
