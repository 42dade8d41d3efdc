"""Structured Streaming jobs: ingest, consume, recover and windowed views."""
