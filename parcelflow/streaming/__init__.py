"""Structured Streaming jobs over the topics: ingest and running aggregates."""
