"""Structured Streaming jobs: ingestion with quarantine, running aggregates and upserts."""
