"""Structured Streaming jobs: capture ingestion and the run-by-run refresh."""
