"""Structured Streaming versions of the roll-up, ingest, alert and scoring jobs."""
