"""Structured Streaming jobs: live capture, raw-log ingest and features kept current."""
