"""Structured Streaming services that update stored tables with exactly-once semantics."""
