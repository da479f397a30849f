"""Structured Streaming jobs over the scoring request stream."""
