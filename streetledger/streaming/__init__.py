"""Structured Streaming jobs that update tables as requests arrive."""
