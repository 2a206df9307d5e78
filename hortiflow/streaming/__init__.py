"""Structured Streaming jobs over arriving weighing files."""
