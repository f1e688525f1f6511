"""Structured Streaming jobs over profile export files as they arrive."""
