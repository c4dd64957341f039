"""Structured Streaming jobs over the trade message topic."""
