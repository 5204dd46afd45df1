"""Structured Streaming jobs: feed ingest as files land, running counts."""
