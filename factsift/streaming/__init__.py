"""Structured Streaming jobs: refresh countries and index, answer prompt lines."""

from factsift.streaming import refresh

__all__ = ["refresh"]
