"""Audit query entry points, each run against the root directory of a data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barolake.audits import calls, completeness, delivery, payloads, readings
from barolake.sources.dataset import Dataset


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every configured location with its first failed check, if any."""
    return calls.audit_locations(Dataset(spark, data_dir).locations)


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried, failed and unusable polls per location."""
    data = Dataset(spark, data_dir)
    return calls.summarize_poll_health(data.current_responses, data.locations)


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls for each location."""
    return calls.find_poll_outages(Dataset(spark, data_dir).current_responses)


def archive_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archive response for missing hours and array length mismatches."""
    return calls.audit_archive_responses(Dataset(spark, data_dir).archive_responses)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze's duplicate, missing and pending offsets per Kafka partition."""
    data = Dataset(spark, data_dir)
    return delivery.audit_offsets(data.bronze, data.messages)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lateness per city, including the events at risk under the lateness limit."""
    return delivery.summarize_late_arrivals(Dataset(spark, data_dir).bronze)


def lateness_limit_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events at risk under each candidate lateness limit, to help tune the limit."""
    return delivery.evaluate_lateness_limits(Dataset(spark, data_dir).bronze)


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of collection-to-Bronze latency."""
    return delivery.ingest_latency_percentiles(Dataset(spark, data_dir).bronze)


def distinct_events_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and city counts per ingestion hour, per day and overall."""
    return delivery.distinct_events_estimate(Dataset(spark, data_dir).bronze)


def heavy_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot message keys in each Kafka partition."""
    return delivery.find_hot_keys(Dataset(spark, data_dir).bronze)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in payloads, and flag unexpected ones."""
    return payloads.detect_schema_drift(Dataset(spark, data_dir).bronze)


def event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that break deduplication."""
    return payloads.audit_event_ids(Dataset(spark, data_dir).bronze)


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose measures changed between polls."""
    return payloads.observation_revisions(Dataset(spark, data_dir).bronze)


def quality_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per source, city and day."""
    return readings.summarize_quality_by_city_day(Dataset(spark, data_dir).silver)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, range and spread of the ten measures for each source."""
    return readings.profile_measures(Dataset(spark, data_dir).silver)


def live_archive_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, MAE and RMSE of archive versus live temperatures per city."""
    return readings.compute_live_archive_bias(Dataset(spark, data_dir).silver)


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible jumps between live temperatures that pass the range check."""
    return readings.find_temperature_jumps(Dataset(spark, data_dir).silver_live)


def stuck_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's live temperature stayed constant for hours."""
    return readings.find_stuck_temperatures(Dataset(spark, data_dir).silver_live)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with the median of neighbouring cities."""
    data = Dataset(spark, data_dir)
    return readings.neighbour_temperature_check(data.gold, data.locations)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per date that are in both Bronze and live Silver, or in only one."""
    data = Dataset(spark, data_dir)
    return completeness.reconcile_silver(data.bronze, data.silver_live)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, Silver-only and Gold-only hours per city and day."""
    data = Dataset(spark, data_dir)
    return completeness.reconcile_gold(data.silver, data.gold)


def gold_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in each city's Gold history."""
    return completeness.find_gold_gaps(Dataset(spark, data_dir).gold)


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each city as fresh, stale or never observed, and flag whether it is configured."""
    data = Dataset(spark, data_dir)
    return completeness.check_city_freshness(data.silver_live, data.locations)


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 8, 26),
    end: date = date(2026, 9, 3),
) -> DataFrame:
    """Return the date ranges to backfill from the archive for each configured city."""
    data = Dataset(spark, data_dir)
    return completeness.plan_backfill(data.silver, data.locations, start, end)
