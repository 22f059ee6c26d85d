"""Batch jobs that read and write the lake: backfills, Gold loads, quality checks and repairs."""
