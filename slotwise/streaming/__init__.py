"""Structured Streaming jobs over the logged tables, with exactly-once micro-batch outputs."""
