"""Structured Streaming jobs: ingest, merge and count incidents as files arrive."""
