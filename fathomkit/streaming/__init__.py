"""Structured Streaming jobs: append, CSV drop ingest, incremental metrics, alerts."""
