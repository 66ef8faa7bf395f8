"""Structured Streaming jobs over arriving data."""
