"""Structured Streaming jobs over the order and position streams."""
