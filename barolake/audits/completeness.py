"""Completeness and freshness audits for Silver and Gold."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from barolake import schemas
from barolake.functions.times import (
    HOUR,
    SECOND,
    is_timestamp_in_period,
    micros_between,
    count_whole_intervals,
)
from barolake.operators.events import (
    LATENESS_LIMIT,
    parse_valid_events,
    with_observation_date,
)
from barolake.operators.observations import aggregate_hourly, filter_with_city_and_time
from barolake.operators.sequences import HOURLY_SLICE_WIDTH, find_consecutive_pairs


def reconcile_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the events per date that are in both layers, only in Bronze or only in Silver.

    Bronze-only (missing) events can be recovered, while Silver-only (unbacked) events would be lost
    in a rebuild. Each event is counted under its earliest observation date in either layer.
    """
    bronze_events = with_observation_date(parse_valid_events(bronze, fields=()))
    from_bronze, from_silver = (
        df.select("event_id", "observation_date", lit(is_message).alias("is_message"))
        for df, is_message in (
            (bronze_events, True),
            (silver.dropna(subset="event_id"), False),
        )
    )
    bronze_count = col("messages")
    silver_count = col("copies")
    return (
        from_bronze.union(from_silver)
        .groupBy("event_id")
        .agg(
            F.min("observation_date").alias("observation_date"),
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("copies"),
        )
        .groupBy("observation_date")
        .agg(
            F.sum(bronze_count).alias("messages"),
            count_if((bronze_count > 0) & (silver_count > 0)).alias("kept_events"),
            count_if(silver_count == 0).alias("missing_events"),
            count_if(bronze_count == 0).alias("unbacked_events"),
            F.sum(greatest(silver_count - 1, lit(0))).alias("repeated_rows"),
        )
    )


def reconcile_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count matching, mismatched, Silver-only and Gold-only hours per city and day."""
    join_keys = list(schemas.GOLD_KEY)
    # These aggregates do not depend on summation order, so they can be compared exactly.
    exact_metrics = struct("records_count", "min_temperature_c", "max_temperature_c")
    recomputed = col("current")
    stored = col("stored")
    return (
        aggregate_hourly(filter_with_city_and_time(silver))
        .select(*join_keys, exact_metrics.alias("current"))
        .join(gold.select(*join_keys, exact_metrics.alias("stored")), join_keys, "full")
        .groupBy("city", to_date("hour_start").alias("observation_date"))
        .agg(
            count_if(recomputed == stored).alias("equal_hours"),
            count_if(recomputed != stored).alias("stale_hours"),
            count_if(stored.isNull()).alias("unloaded_hours"),
            count_if(recomputed.isNull()).alias("unbacked_hours"),
        )
    )


def find_gold_gaps(gold: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each city's first and last Gold row."""
    pairs = find_consecutive_pairs(
        gold,
        key=["city"],
        point=["hour_start"],
        width=HOURLY_SLICE_WIDTH,
        keep=lambda earlier, later: later["hour_start"]
        >= earlier["hour_start"] + 2 * HOUR,
    )
    previous_hour = col("earlier.hour_start")
    next_hour = col("later.hour_start")
    return pairs.select(
        "city",
        (previous_hour + HOUR).alias("gap_start"),
        (next_hour - HOUR).alias("gap_end"),
        (
            count_whole_intervals(micros_between(previous_hour, next_hour), HOUR) - 1
        ).alias("missing_hours"),
    )


def check_city_freshness(
    silver: DataFrame, locations: DataFrame, stale_after: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Classify each city as fresh, stale or never observed, and flag whether it is configured.

    Lag is measured from the latest observation across all cities, so a stopped stream does not
    mark every city as stale.
    """
    latest = (
        filter_with_city_and_time(silver)
        .groupBy("city")
        .agg(F.max("observed_at").alias("last_observed_at"))
    )
    reference_time = latest.agg(F.max("last_observed_at")).scalar()
    lag_seconds = col("seconds_behind")
    status = when(lag_seconds > stale_after.total_seconds(), "stale").when(
        lag_seconds.isNull(), "never"
    )
    return (
        _get_configured_cities(locations)
        .withColumn("listed", lit(True))
        .join(latest, "city", "full")
        .fillna({"listed": False})
        .withColumn(
            "seconds_behind",
            count_whole_intervals(
                micros_between("last_observed_at", reference_time), SECOND
            ),
        )
        .withColumn("status", status.otherwise("fresh"))
    )


def plan_backfill(
    silver: DataFrame, locations: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the date ranges to backfill so that every configured city has full hourly coverage."""
    hour_bitmap = bit_or(expr("shiftleft(1, hour(observed_at))"))
    daily_coverage = (
        filter_with_city_and_time(silver)
        .filter(is_timestamp_in_period(col("observed_at"), start, end))
        .groupBy("city", to_date("observed_at").alias("day"))
        .agg(bit_count(hour_bitmap).alias("hours"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # Each city's window partition has at most one row per day of the period.
    run_id = unix_date("day") - row_number().over(
        Window.partitionBy("city").orderBy("day")
    )
    return (
        _get_configured_cities(locations)
        .withColumn("day", explode(sequence(lit(start), lit(end))))
        .join(daily_coverage, ["city", "day"], "left")
        .withColumn("missing", 24 - zeroifnull("hours"))
        .filter(col("missing") > 0)
        .withColumn("run", run_id)
        .groupBy("city", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("missing").alias("missing_hours"),
        )
        .drop("run")
    )


def _get_configured_cities(locations: DataFrame) -> DataFrame:
    return locations.select(col("name").alias("city")).dropna().distinct()
