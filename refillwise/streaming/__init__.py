"""Structured Streaming jobs over arriving order lines and export text."""
