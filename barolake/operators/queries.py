"""Queries that run individual ingestion stages against a lake to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.operators import archive, events, rules
from barolake.sources.dataset import Dataset


def normalize_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each live response into an event with its location and id, or a skip reason."""
    dataset = Dataset(spark, data_dir)
    normalized = events.build_events(dataset.current_responses, dataset.locations)
    return normalized.select("response_id", "skip_reason", "event.*")


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each Bronze row into event fields and timestamps, with any Silver rejection reason."""
    parsed = events.with_observation_date(
        events.parse_events(Dataset(spark, data_dir).bronze)
    )
    reason = events.rejection_reason().alias("reason")
    return parsed.select(*events.ARRIVAL_ORDER, *schemas.SILVER.names, reason)


def batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all valid Bronze events, keeping the first arrival regardless of lateness."""
    return events.get_first_arrivals(Dataset(spark, data_dir).bronze)


def explode_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid archive responses, including superseded ones, into hourly Silver rows."""
    dataset = Dataset(spark, data_dir)
    hourly_rows = archive.explode_hours(dataset.archive_responses, dataset.locations)
    return hourly_rows.select("request_id", *schemas.SILVER.names)


def silver_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of streamed and backfilled observations used by all Silver readers."""
    return Dataset(spark, data_dir).silver


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the five data quality counts for all of Silver."""
    return rules.count_violations(Dataset(spark, data_dir).silver)
