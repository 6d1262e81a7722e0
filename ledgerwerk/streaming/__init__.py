"""Structured Streaming jobs over delivered feed files landing in a folder."""
