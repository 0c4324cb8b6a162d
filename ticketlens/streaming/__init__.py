"""Structured Streaming jobs over arriving booking files."""
