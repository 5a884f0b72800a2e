"""Structured Streaming jobs that keep bar-derived tables current as deliveries arrive."""
