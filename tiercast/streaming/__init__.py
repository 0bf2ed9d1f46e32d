"""Structured Streaming jobs that tolerate duplicates, late data and restarts."""
