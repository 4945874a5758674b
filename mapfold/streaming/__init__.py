"""Structured Streaming forms of the pair-count and mean jobs."""
