"""Structured Streaming jobs over the rental and payment change feeds."""
