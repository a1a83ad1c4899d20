"""Structured Streaming jobs over arriving track files."""
