"""Structured Streaming jobs over a record log that arrives as files."""
