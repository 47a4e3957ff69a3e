"""Structured Streaming jobs that keep current cells, statistics and verdicts up to date."""
