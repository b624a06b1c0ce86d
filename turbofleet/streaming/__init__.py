"""Structured Streaming jobs: Silver ingest, stateful aggregates, quarantine."""
