"""Structured Streaming jobs over the article topic."""
