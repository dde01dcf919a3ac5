"""Structured Streaming jobs for CSV ingestion and incrementally updated observation tables."""
