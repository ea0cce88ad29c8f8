"""Structured Streaming jobs and the snapshot upsert table."""
