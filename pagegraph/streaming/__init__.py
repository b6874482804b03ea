"""Structured Streaming jobs over page lines and request logs."""
