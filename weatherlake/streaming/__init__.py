"""Structured Streaming queries over the observation topic."""
