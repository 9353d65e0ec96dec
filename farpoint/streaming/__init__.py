"""Structured Streaming ingest and scoring jobs."""
