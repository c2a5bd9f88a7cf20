"""Structured Streaming runners and stateful streaming jobs."""
