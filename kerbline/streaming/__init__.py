"""Structured Streaming jobs over the ride feed, ride files and text lines."""
