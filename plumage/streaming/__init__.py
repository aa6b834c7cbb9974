"""Structured Streaming jobs over arriving sample records."""
