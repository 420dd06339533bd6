"""Structured Streaming jobs that read tree updates and the landing directory and persist their results to tables."""
