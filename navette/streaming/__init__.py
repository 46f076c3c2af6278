"""Structured Streaming jobs and incremental merges over the readings."""
