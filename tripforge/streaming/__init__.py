"""Structured Streaming jobs that incrementally update tables as rows, files or reports arrive."""
