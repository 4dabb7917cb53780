"""Structured Streaming jobs over the shot feed."""
