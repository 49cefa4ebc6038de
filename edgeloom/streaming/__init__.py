"""Structured Streaming consumers that incrementally update stored graph tables and results."""
