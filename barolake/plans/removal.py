"""Delete expired rows from the lake and archive the rows of cities that are no longer listed.

Only the affected date partitions (files in Bronze) are rewritten, preserving all columns. Stop the
streams first: they write to these tables and would reprocess rewritten files as new data.
"""

import dataclasses
import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    lit,
    to_date,
    when,
)

from barolake import schemas
from barolake.frames import materialize, union_all
from barolake.functions.times import truncate_to_hour
from barolake.operators.events import is_valid_event, parse_events
from barolake.operators.joins import lookup_join
from barolake.operators.observations import HISTORY, LIVE, filter_with_city_and_time
from barolake.plans.silver_upkeep import recovered_table
from barolake.sources.lake import SilverFolders, bronze_table, gold_table
from barolake.sources.locations import load_locations
from barolake.sources.table import Table

log = logging.getLogger(__name__)

BRONZE, GOLD = "bronze", "gold"
_GOES, _FILE = "_goes", "archived_from"

# Adds the deletion flag ``_GOES``, which is true for rows to delete and never null.
DeletionMarker = Callable[[DataFrame], DataFrame]


def expire_old_rows(
    spark: SparkSession,
    bronze_path: str,
    silver: SilverFolders,
    gold_path: str,
    ingested_before: datetime,
    observed_before: datetime,
) -> DataFrame:
    """Delete old Bronze and Silver rows, retaining those the next layer has not yet loaded.

    A valid message is retained until its id is in live Silver. A city hour is retained in both live
    and history Silver unless Gold loaded it after all its rows were collected. Bronze is processed
    first because its check depends on Silver, so an interrupted run can safely be rerun. Returns
    ``expired_rows`` and the remaining ``recent_rows`` and ``held_rows`` per ``layer`` and
    ``data_date``.
    """
    tables = _layers(spark, bronze_path, silver)
    times = {
        layer: col("ingested_at" if layer == BRONZE else "observed_at")
        for layer in tables
    }
    is_old = {
        layer: (
            time < (ingested_before if layer == BRONZE else observed_before)
        ).eqNullSafe(True)
        for layer, time in times.items()
    }

    def select_count_keys(layer: str, df: DataFrame) -> DataFrame:
        return df.select(
            to_date(times[layer]).alias("data_date"), is_old[layer].alias("old")
        )

    counts_before = materialize(
        _count_rows_per_layer(tables, select_count_keys).withColumn("left", lit(False))
    )
    silver_ids = tables[LIVE].read().select("event_id").distinct()
    _delete_marked_rows(
        tables[BRONZE],
        partial(_mark_expired_messages, is_old=is_old[BRONZE], in_silver=silver_ids),
    )
    old_observations = silver.read(spark).filter(col("observed_at") < observed_before)
    loaded_hours = materialize(
        _get_loaded_hours(old_observations, gold_table(spark, gold_path).read())
    )
    for layer in sorted(tables.keys() - {BRONZE}):
        _delete_marked_rows(
            tables[layer],
            partial(
                _mark_expired_observations, is_old=is_old[layer], loaded=loaded_hours
            ),
        )

    counts = counts_before.union(
        _count_rows_per_layer(tables, select_count_keys).withColumn("left", lit(True))
    )
    is_remaining = col("left")
    is_past_retention = col("old")
    return counts.groupBy("layer", "data_date").agg(
        _sum_rows_where(is_remaining & ~is_past_retention).alias("recent_rows"),
        _sum_rows_where(is_remaining & is_past_retention).alias("held_rows"),
        (_sum_rows_where(~is_remaining) - _sum_rows_where(is_remaining)).alias(
            "expired_rows"
        ),
    )


def retire_cities(
    spark: SparkSession,
    locations_path: str,
    bronze_path: str,
    silver: SilverFolders,
    gold_path: str,
    archive_path: str,
) -> DataFrame:
    """Move all rows of cities missing from the locations list to one archive folder per layer.

    A message's city comes from its payload, falling back to its key. Rows without a city are kept.
    Archived rows record their source file, so rerunning an interrupted run does not duplicate them.
    Returns ``kept_rows`` and ``archived_rows`` per ``layer`` and ``city``.
    """
    active_cities = (
        load_locations(spark, locations_path)
        .select(col("name").alias("city"))
        .distinct()
    )
    tables = _layers(spark, bronze_path, silver, gold_path)
    archives = {
        layer: _archive_table(tables[layer], f"{archive_path}/{layer}")
        for layer in tables
    }

    def mark_retired(layer: str, df: DataFrame) -> DataFrame:
        active_lookup = active_cities.withColumn(_GOES, lit(False))
        joined = lookup_join(_with_city(layer, df), active_lookup, ["city"], "left")
        return joined.withColumn(_GOES, coalesce(_GOES, col("city").isNotNull()))

    for layer, table in tables.items():
        retired_rows = materialize(
            mark_retired(layer, _read_with_file_names(table)).filter(_GOES)
        )
        if retired_rows.isEmpty():
            continue
        archived_keys = (
            archives[layer].finish_writes().read().select("city", _FILE).distinct()
        )
        archives[layer].append(
            lookup_join(retired_rows, archived_keys, archived_keys.columns, "left_anti")
        )
        _delete_marked_rows(table, partial(mark_retired, layer), retired_rows)

    retained_counts = _count_rows_per_layer(
        tables, lambda layer, df: _with_city(layer, df).select("city")
    )
    archived_counts = _count_rows_per_layer(archives, lambda _, df: df.select("city"))
    counts = retained_counts.withColumn("moved", lit(False)).union(
        archived_counts.withColumn("moved", lit(True))
    )
    return counts.groupBy("layer", "city").agg(
        _sum_rows_where(~col("moved")).alias("kept_rows"),
        _sum_rows_where(col("moved")).alias("archived_rows"),
    )


def _layers(
    spark: SparkSession,
    bronze_path: str,
    silver: SilverFolders,
    gold_path: str | None = None,
) -> dict[str, Table]:
    tables = {
        BRONZE: bronze_table(spark, bronze_path),
        LIVE: recovered_table(spark, silver.live),
    }
    if not silver.is_one_folder(spark):
        tables[HISTORY] = recovered_table(spark, silver.history)
    if gold_path:
        tables[GOLD] = gold_table(spark, gold_path)
    return {
        layer: dataclasses.replace(
            table.finish_writes().with_stored_columns(), versions_kept=0
        )
        for layer, table in tables.items()
    }


def _archive_table(table: Table, path: str) -> Table:
    extra_columns = [name for name in ("city", _FILE) if name not in table.schema.names]
    schema = schemas.schema_of(
        table.schema, **dict.fromkeys(extra_columns, schemas.TEXT)
    )
    return Table(table.spark, path, schema)


def _read_with_file_names(table: Table) -> DataFrame:
    file_name = col("_metadata.file_name") if table.partitions() else lit("")
    return table.read().withColumn(_FILE, file_name)


def _delete_marked_rows(
    table: Table, mark_rows: DeletionMarker, rows_to_delete: DataFrame | None = None
) -> None:
    """Rewrite affected partitions without the marked rows. Pass ``rows_to_delete`` if known."""
    rows_to_delete = (
        mark_rows(_read_with_file_names(table)).filter(_GOES)
        if rows_to_delete is None
        else rows_to_delete
    )
    if table.partition_by:
        affected_partitions = table.partitions_of(rows_to_delete)
    else:
        affected_partitions = {
            unquote(name)
            for (name,) in rows_to_delete.select(_FILE).distinct().collect()
        }
    if affected_partitions:
        table.replace(
            mark_rows(table.read(affected_partitions)).filter(~col(_GOES)),
            affected_partitions,
        )
    log.info("rewrote %d partitions of %s", len(affected_partitions), table.path)


def _with_city(layer: str, df: DataFrame) -> DataFrame:
    if layer != BRONZE:
        return df
    city = coalesce("city", "event_key").alias("city")
    return parse_events(df, fields=()).select(*df.columns, city)


def _mark_expired_messages(
    bronze: DataFrame, is_old: Column, in_silver: DataFrame
) -> DataFrame:
    loaded_ids = in_silver.withColumn("taken", lit(True))
    joined = lookup_join(
        parse_events(bronze, fields=()), loaded_ids, ["event_id"], "left"
    )
    return joined.withColumn(_GOES, is_old & (isnotnull("taken") | ~is_valid_event()))


def _get_loaded_hours(observations: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the city hours last updated in Gold after all their observations were collected."""
    return (
        filter_with_city_and_time(observations)
        .groupBy("city", truncate_to_hour("observed_at").alias("hour_start"))
        .agg(
            when(every(isnotnull("collected_at")), F.max("collected_at")).alias(
                "complete"
            )
        )
        .join(gold, list(schemas.GOLD_KEY))
        .filter(col("updated_at") > col("complete"))
        .select(*schemas.GOLD_KEY, lit(True).alias("loaded"))
    )


def _mark_expired_observations(
    silver: DataFrame, is_old: Column, loaded: DataFrame
) -> DataFrame:
    observations = silver.withColumn("hour_start", truncate_to_hour("observed_at"))
    joined = lookup_join(observations, loaded, schemas.GOLD_KEY, "left")
    return joined.withColumn(_GOES, is_old & isnotnull("loaded"))


def _count_rows_per_layer(
    tables: Mapping[str, Table], select_keys: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Count each layer's current ``rows``, grouped by the columns that ``select_keys`` returns."""
    layer_dfs = [
        select_keys(layer, table.read()).select(lit(layer).alias("layer"), "*")
        for layer, table in tables.items()
    ]
    return (
        union_all(layer_dfs).groupBy(layer_dfs[0].columns).agg(count("*").alias("rows"))
    )


def _sum_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
