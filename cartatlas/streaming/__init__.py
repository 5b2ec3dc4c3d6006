"""Structured Streaming jobs that update tables incrementally, with exactly-once semantics across restarts."""
