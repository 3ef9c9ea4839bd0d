"""Structured Streaming jobs over landed event tables."""
