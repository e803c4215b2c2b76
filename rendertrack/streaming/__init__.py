"""Structured Streaming jobs over arriving manifest records."""
