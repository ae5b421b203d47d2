"""Structured Streaming jobs over landed drops: incremental ingest, alerts, running counts."""
