"""Structured Streaming jobs: line ingestion and running totals from a landing folder."""
