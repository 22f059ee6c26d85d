"""Queries that run each batch job on a copy of a lake's tables and return its output."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.frames import materialize
from barolake.operators import archive, rules
from barolake.plans import (
    backfill,
    bronze_upkeep,
    end_to_end,
    locations,
    removal,
    repair,
    silver_upkeep,
)
from barolake.sources.dataset import Dataset
from barolake.sources.lake import (
    Lake,
    SilverFolders,
    bronze_table,
    gold_table,
    silver_table,
    sourced_table,
    with_gold_date,
)


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the city-days covered by the archive responses and return Silver history."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake("backfill")
    history = silver_table(spark, lake.silver.history)
    history.append(dataset.silver_history)
    backfill.run_backfill(
        spark,
        dataset.paths.locations,
        dataset.paths.archive_responses,
        history.path,
        lake.report("backfill"),
    )
    return history.read()


def backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a backfill would write per city and day, per city and in total."""
    dataset = Dataset(spark, data_dir)
    response_days = archive.count_hours_per_response_day(
        dataset.archive_responses, dataset.locations
    )
    return archive.manifest(archive.get_latest_response_days(response_days))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each Silver quality rule that ``run_quality`` enforces."""
    return rules.evaluate_rules(Dataset(spark, data_dir).silver)


def live_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new Gold table from the polled responses via the topic, Bronze and Silver."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake("live")
    end_to_end.run_live_path(
        spark, dataset.paths.locations, dataset.paths.current_responses, lake
    )
    return _hours(spark, lake)


def backfill_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return the upserted Gold rows."""
    dataset = Dataset(spark, data_dir)
    lake = _create_lake_with_gold(dataset, "backfill-to-gold")
    silver_table(spark, lake.silver.history).append(dataset.silver_history)
    changes = end_to_end.run_backfill_to_gold(
        spark,
        dataset.paths.locations,
        dataset.paths.archive_responses,
        SilverFolders(dataset.paths.silver.live, lake.silver.history),
        lake.gold,
        lake.report("backfill"),
    )
    return _read_changed_hours(spark, lake, changes)


def lake_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold using only Bronze and the archive responses."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake("rebuild")
    source_paths = dataset.paths
    end_to_end.rebuild_lake(
        spark,
        source_paths.locations,
        source_paths.bronze,
        source_paths.archive_responses,
        lake,
    )
    return _hours(spark, lake)


def silver_merge_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed and backfilled observations into one table, deduplicated by event."""
    dataset = Dataset(spark, data_dir)
    merged = silver_upkeep.merged_table(spark, dataset.new_lake("merged").root)
    silver_upkeep.merge_paths(spark, dataset.paths.silver, merged.path)
    return merged.read()


def silver_late_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live Silver after adding missing Bronze events, flagged as ``recovered``."""
    dataset = Dataset(spark, data_dir)
    live_path = dataset.new_lake("recovery").silver.live
    silver_table(spark, live_path).append(dataset.silver_live)
    silver_upkeep.recover_late_events(spark, dataset.paths.bronze, live_path)
    live_rows = silver_upkeep.recovered_table(spark, live_path).read()
    return live_rows.drop("source").fillna({"recovered": False})


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both Silver paths into a few files per date with one schema, and return all rows."""
    dataset = Dataset(spark, data_dir)
    compacted = sourced_table(spark, dataset.new_lake("compacted").root)
    silver_upkeep.compact(spark, dataset.paths.silver, compacted.path)
    return compacted.read()


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic messages missing from Bronze and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    bronze = bronze_table(spark, dataset.new_lake("catch-up").bronze)
    bronze.append(dataset.bronze)
    return bronze_upkeep.catch_up(spark, dataset.topic, bronze.path)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that fail Silver validation, with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    quarantine = bronze_upkeep.quarantine_table(
        spark, dataset.new_lake("quarantine").root
    )
    bronze_upkeep.quarantine_invalid(spark, dataset.paths.bronze, quarantine.path)
    return quarantine.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay repairable Bronze rows into Silver and return the outcome for each rejected row."""
    dataset = Dataset(spark, data_dir)
    live_table = silver_table(spark, dataset.new_lake("repair").silver.live)
    live_table.append(dataset.silver_live)
    return repair.replay_rejected(spark, dataset.paths.bronze, live_table.path)


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    landed_before: datetime = datetime(2026, 9, 4, 12, tzinfo=UTC),
    observed_before: datetime = datetime(2026, 9, 3, tzinfo=UTC),
) -> DataFrame:
    """Apply retention cutoffs and count recent, held-back and expired rows per layer and date."""
    dataset = Dataset(spark, data_dir)
    lake = _seed_bronze_and_silver(dataset, dataset.new_lake("retention"))
    return removal.expire_old_rows(
        spark,
        lake.bronze,
        lake.silver,
        dataset.paths.gold,
        landed_before,
        observed_before,
    )


def city_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cities no longer listed and count retained and archived rows per layer and city."""
    dataset = Dataset(spark, data_dir)
    lake = _seed_bronze_and_silver(
        dataset, _create_lake_with_gold(dataset, "retirement")
    )
    return removal.retire_cities(
        spark,
        dataset.paths.locations,
        lake.bronze,
        lake.silver,
        lake.gold,
        lake.report("retire"),
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's label and position history as numbered versions."""
    dataset = Dataset(spark, data_dir)
    history = locations.history_table(spark, dataset.new_lake("location-history").root)
    locations.rebuild_history(spark, dataset.paths.silver, history.path)
    return history.read()


def _seed_bronze_and_silver(dataset: Dataset, lake: Lake) -> Lake:
    bronze_table(dataset.spark, lake.bronze).append(dataset.bronze)
    silver_table(dataset.spark, lake.silver.live).append(dataset.silver_live)
    silver_table(dataset.spark, lake.silver.history).append(dataset.silver_history)
    return lake


def _create_lake_with_gold(dataset: Dataset, label: str) -> Lake:
    lake = dataset.new_lake(label)
    gold_table(dataset.spark, lake.gold).append(with_gold_date(dataset.gold))
    return lake


def _hours(spark: SparkSession, lake: Lake) -> DataFrame:
    return gold_table(spark, lake.gold).read().select(*schemas.HOURLY.names)


def _read_changed_hours(
    spark: SparkSession, lake: Lake, changes: DataFrame
) -> DataFrame:
    changed_rows = _hours(spark, lake).join(changes, list(schemas.GOLD_KEY))
    return changed_rows.select(*schemas.HOURLY.names, "action")
