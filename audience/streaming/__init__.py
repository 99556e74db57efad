"""Structured Streaming jobs over arriving log lines: ingestion, running label
coverage and gender scoring, each restartable from its checkpoint."""
