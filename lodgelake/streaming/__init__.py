"""Structured Streaming jobs over the review file feed."""
