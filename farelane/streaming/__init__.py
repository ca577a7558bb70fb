"""Structured Streaming jobs: bronze ingest and the streams that refine it."""
