"""Structured Streaming jobs that incrementally update price tables as rows arrive."""
