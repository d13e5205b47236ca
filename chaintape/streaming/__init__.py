"""Structured Streaming jobs over continuously arriving files."""
