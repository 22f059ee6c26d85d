"""Structured Streaming jobs: live ingestion into Silver and incrementally updated tables."""
