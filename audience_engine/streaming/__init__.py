"""Structured Streaming jobs over the channel event feed."""
