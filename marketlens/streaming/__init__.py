"""Structured Streaming jobs over the live event export."""
