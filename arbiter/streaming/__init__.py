"""Structured Streaming jobs over model replies as they arrive."""
