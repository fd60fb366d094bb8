"""Structured Streaming jobs over the operational feeds."""
