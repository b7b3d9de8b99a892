"""Structured Streaming jobs over the delivery feed."""
