"""Structured Streaming jobs: incremental mart refresh and streaming price ingest."""
