"""Profiling and anomaly detection for measurements, beyond the basic range check."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from barolake import schemas
from barolake.functions.measures import (
    finite_or_null,
    is_valid_temperature,
    round_for_comparison,
)
from barolake.functions.times import HOUR
from barolake.operators.medians import compute_neighbour_medians
from barolake.operators.observations import HISTORY, LIVE, filter_with_city_and_time
from barolake.operators.proximity import get_city_sites
from barolake.operators.rules import count_violations, violation_conditions
from barolake.operators.sequences import (
    EQUAL_ROW_SLICES,
    find_consecutive_pairs,
    find_runs,
)


def summarize_quality_by_city_day(silver: DataFrame) -> DataFrame:
    """Count data quality violations per source, city and stored date to help locate failures."""
    violation_counts = count_violations(silver, "source", "city", "observation_date")
    return violation_counts.withColumn("passed", greatest(*violation_conditions()) == 0)


def profile_measures(silver: DataFrame) -> DataFrame:
    """Profile each measure's completeness, range and spread per source, including empty sources."""

    def build_profile(measure: str) -> Column:
        value = finite_or_null(measure)
        return struct(
            lit(measure).alias("measure"),
            (count("*") - count(measure)).alias("null_values"),
            (count(measure) - count(value)).alias("non_finite_values"),
            count(value).alias("finite_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev_value"),
        )

    profiles = array(*map(build_profile, schemas.MEASURES)).alias("profiles")
    live, history = (
        silver.filter(col("source") == source)
        .agg(profiles)
        .select(lit(source).alias("source"), inline("profiles"))
        for source in (LIVE, HISTORY)
    )
    return live.union(history)


def compute_live_archive_bias(silver: DataFrame) -> DataFrame:
    """Compute per-city bias, MAE and RMSE of archive versus live temperatures, matched on time."""

    def avg_temperature(source: str) -> Column:
        return avg(when(col("source") == source, col("temperature_c")))

    difference = col("difference")
    return (
        _filter_valid_readings(silver)
        .groupBy("city", "observed_at")
        .agg((avg_temperature(HISTORY) - avg_temperature(LIVE)).alias("difference"))
        .filter(difference.isNotNull())
        .groupBy("city")
        .agg(
            count("*").alias("pairs"),
            avg(difference).alias("bias_c"),
            avg(F.abs(difference)).alias("mae_c"),
            sqrt(avg(difference**2)).alias("rmse_c"),
        )
    )


def find_temperature_jumps(
    silver: DataFrame, max_gap: timedelta = HOUR, threshold_c: float = 10.0
) -> DataFrame:
    """Find changes over ``threshold_c`` between consecutive readings at most ``max_gap`` apart."""

    def compute_change(earlier: Column, later: Column) -> Column:
        return round_for_comparison(later["temperature_c"] - earlier["temperature_c"])

    def is_jump(earlier: Column, later: Column) -> Column:
        return _is_within_interval(earlier, later, max_gap) & (
            F.abs(compute_change(earlier, later)) > threshold_c
        )

    reading_columns = ["observed_at", "temperature_c"]
    jumps = find_consecutive_pairs(
        _deduplicate_readings(silver),
        ["city"],
        reading_columns,
        EQUAL_ROW_SLICES,
        is_jump,
    )
    return jumps.select(
        "city",
        "later.observed_at",
        col("earlier.observed_at").alias("previous_at"),
        "later.temperature_c",
        col("earlier.temperature_c").alias("previous_temperature_c"),
        compute_change(col("earlier"), col("later")).alias("change_c"),
    )


def find_stuck_temperatures(
    silver: DataFrame, max_gap: timedelta = HOUR, min_duration: timedelta = 3 * HOUR
) -> DataFrame:
    """Find periods of at least ``min_duration`` in which a city's temperature stayed constant."""

    def is_unchanged(earlier: Column, later: Column) -> Column:
        is_equal = later["temperature_c"] == earlier["temperature_c"]
        return is_equal & _is_within_interval(earlier, later, max_gap)

    constant_runs = find_runs(
        _deduplicate_readings(silver),
        key=["city"],
        point=["observed_at", "temperature_c"],
        width=EQUAL_ROW_SLICES,
        continues=is_unchanged,
        figures={"readings": (F.sum, lit(1))},
        keep=col("last.observed_at") >= col("first.observed_at") + min_duration,
    )
    return constant_runs.select(
        "city",
        col("first.observed_at").alias("started_at"),
        col("last.observed_at").alias("ended_at"),
        "first.temperature_c",
        "readings",
    )


def neighbour_temperature_check(
    gold: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    min_neighbours: int = 3,
    threshold_c: float = 5.0,
) -> DataFrame:
    """Compare each city's hourly temperature with the exact median of neighbouring cities."""
    valid_hours = gold.filter(is_valid_temperature("avg_temperature_c"))
    readings = valid_hours.select(
        "city", "hour_start", col("avg_temperature_c").alias("value")
    )
    is_suspect = (col("neighbours") >= min_neighbours) & (
        F.abs("deviation_c") > threshold_c
    )
    return (
        compute_neighbour_medians(readings, get_city_sites(locations), radius_km)
        .withColumn("deviation_c", round_for_comparison(col("value") - col("median")))
        .withColumn("suspect", is_suspect)
        .withColumnsRenamed(
            {"value": "avg_temperature_c", "median": "neighbour_median_c"}
        )
    )


def _filter_valid_readings(silver: DataFrame) -> DataFrame:
    return filter_with_city_and_time(silver).filter(
        is_valid_temperature("temperature_c")
    )


def _deduplicate_readings(silver: DataFrame) -> DataFrame:
    grouped_readings = _filter_valid_readings(silver).groupBy("city", "observed_at")
    return grouped_readings.agg(F.min("temperature_c").alias("temperature_c"))


def _is_within_interval(earlier: Column, later: Column, max_gap: timedelta) -> Column:
    return later["observed_at"] <= earlier["observed_at"] + max_gap
