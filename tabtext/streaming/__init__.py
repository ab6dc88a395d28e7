"""Structured Streaming jobs over the comment feed and the label fixes."""
