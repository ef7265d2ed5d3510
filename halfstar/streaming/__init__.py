"""Structured Streaming consumers of the rating feed."""
