"""Structured Streaming jobs over the raw topic."""
