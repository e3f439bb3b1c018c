"""Structured Streaming jobs that keep stored results up to date without dropping late-arriving data."""
