"""Union, deduplication and hourly aggregation of Silver observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from barolake import schemas
from barolake.functions.times import truncate_to_hour

LIVE, HISTORY = "live", "history"


def union_live_and_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Union both ingestion paths without deduplicating.

    A stored ``source`` is preserved because compacted folders contain rows from both paths. A null
    ``source`` defaults to the path the row was read from.
    """
    return live.fillna({"source": LIVE}).unionByName(
        history.fillna({"source": HISTORY})
    )


def filter_with_city_and_time(silver: DataFrame) -> DataFrame:
    """Keep observations with the non-null city and timestamp needed for hourly aggregation."""
    return silver.filter(col("city").isNotNull() & col("observed_at").isNotNull())


def deduplicate_by_event_id(silver: DataFrame) -> DataFrame:
    """Keep one whole row per event id, with the id's original row count in ``copies``.

    Prefer live over history, then the earliest ``collected_at``. The remaining columns break ties,
    nulls last, so the result is deterministic. Partial aggregation deduplicates before the shuffle.
    """
    tiebreak_cols = [
        name
        for name in schemas.SILVER.names
        if name not in ("event_id", "collected_at")
    ]
    sort_keys = [(col("source") != LIVE).alias("is_history"), col("source")]
    for name in ("collected_at", *tiebreak_cols):
        sort_keys += [col(name).isNull().alias(f"lacks_{name}"), col(name)]
    return (
        silver.groupBy("event_id")
        .agg(F.min(struct(*sort_keys)).alias("winner"), count("*").alias("copies"))
        .select("event_id", "winner.*", "copies")
        .select(*schemas.SOURCED_SILVER.names, "copies")
    )


def hourly_aggregates() -> list[Column]:
    """Return the Gold aggregate expressions. Total precipitation defaults to 0 instead of null."""
    return [
        F.max("display_name").alias("display_name"),
        avg("temperature_c").alias("avg_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        avg("relative_humidity_pct").alias("avg_humidity_pct"),
        coalesce(F.sum("precipitation_mm"), lit(0.0)).alias("total_precipitation_mm"),
        avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        count("*").alias("records_count"),
    ]


def aggregate_hourly(silver: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate all input rows by city and hour into the Gold metrics and any ``extra_aggs``."""
    return (
        silver.groupBy("city", truncate_to_hour("observed_at").alias("hour_start"))
        .agg(
            *hourly_aggregates(),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
        .select(*schemas.HOURLY.names, *extra_aggs)
    )
