"""Structured Streaming jobs over the text log landing."""
