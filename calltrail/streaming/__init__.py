"""Structured Streaming jobs over arriving delivery and export files."""
