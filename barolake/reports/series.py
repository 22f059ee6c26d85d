"""Hourly time series reports per city: rolling aggregates, rain spells, anomalies and smoothing.

Every window is partitioned by city and time slice, so no task processes a city's full history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from barolake.functions.measures import (
    finite_or_null,
    is_positive,
    is_valid_temperature,
    round_for_comparison,
)
from barolake.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    time_bucket_index,
    micros_since_midnight,
)
from barolake.operators.sequences import (
    HOURLY_SLICE_WIDTH,
    OWN,
    SLICE,
    assign_overlapping_slices,
    find_runs,
    sliced_window,
)

# Smoothing scales each slice's rows by powers of two, which overflow a double beyond 2 ** 1023.
_HALF_LIVES_PER_SLICE = 768


def hourly_temperatures(gold: DataFrame) -> DataFrame:
    """Return the hourly rows that have a valid mean temperature."""
    valid_df = gold.filter(is_valid_temperature("avg_temperature_c"))
    return valid_df.select("city", "hour_start", "avg_temperature_c")


def rolling_24h(gold: DataFrame) -> DataFrame:
    """Compute trailing 24-hour aggregates per city. Gaps leave fewer rows in the range window."""
    window_24h = sliced_window("hour_start", "city").rangeBetween(1 - to_micros(DAY), 0)
    precipitation = F.sum(finite_or_null("total_precipitation_mm")).over(window_24h)
    metrics = {
        "hours_present": count("*").over(window_24h),
        "avg_temperature_24h": avg(finite_or_null("avg_temperature_c")).over(
            window_24h
        ),
        "precipitation_24h": coalesce(precipitation, lit(0.0)),
        "max_wind_24h": F.max(finite_or_null("max_wind_speed_kmh")).over(window_24h),
    }
    sliced_df = assign_overlapping_slices(gold, "hour_start", DAY, HOURLY_SLICE_WIDTH)
    return (
        sliced_df.withColumns(metrics)
        .filter(OWN)
        .select("city", "hour_start", *metrics)
    )


def temperature_anomalies(
    gold: DataFrame,
    baseline_days: int = 30,
    min_samples: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute each hour's z-score against the same time of day on the preceding days."""
    lookback = baseline_days * DAY
    time_of_day_window = sliced_window(
        "hour_start", "city", micros_since_midnight("hour_start")
    )
    baseline_window = time_of_day_window.rangeBetween(
        -to_micros(lookback), -to_micros(DAY)
    )
    temperature = col("avg_temperature_c")
    return (
        assign_overlapping_slices(
            hourly_temperatures(gold), "hour_start", lookback, 64 * lookback
        )
        .withColumns(
            {
                "samples": count("*").over(baseline_window),
                "normal_c": avg(temperature).over(baseline_window),
                "spread": stddev_samp(temperature).over(baseline_window),
            }
        )
        .filter(col(OWN) & (col("samples") >= min_samples) & (col("spread") > 0))
        .withColumn("z_score", (temperature - col("normal_c")) / col("spread"))
        .withColumn(
            "anomalous", F.abs(round_for_comparison(col("z_score"))) > z_threshold
        )
        .select("city", "hour_start", temperature, "normal_c", "z_score", "anomalous")
    )


def rain_spells(gold: DataFrame) -> DataFrame:
    """Return each run of consecutive wet hours with its duration, total and peak precipitation."""
    precipitation = col("total_precipitation_mm")
    spells_df = find_runs(
        gold.filter(is_positive("total_precipitation_mm")),
        key=["city"],
        point=["hour_start"],
        width=HOURLY_SLICE_WIDTH,
        continues=lambda prev, curr: curr["hour_start"] == prev["hour_start"] + HOUR,
        figures={
            "wet_hours": (F.sum, lit(1)),
            "total_mm": (F.sum, precipitation),
            "peak": (F.min, struct((-precipitation).alias("minus_mm"), "hour_start")),
        },
    )
    return spells_df.select(
        "city",
        col("first.hour_start").alias("first_hour"),
        col("last.hour_start").alias("last_hour"),
        "wet_hours",
        "total_mm",
        (-col("peak.minus_mm")).alias("peak_mm"),
        col("peak.hour_start").alias("peak_hour"),
    )


def gap_interpolation(gold: DataFrame, max_filled_hours: int = 6) -> DataFrame:
    """Return each city's valid temperatures, with short gaps filled by linear interpolation."""
    lookback = (max_filled_hours + 1) * HOUR
    window = sliced_window("hour_start", "city")
    gap_micros = micros_between("from_hour", "hour_start")
    is_fillable_gap = gap_micros.between(to_micros(HOUR) + 1, to_micros(lookback))
    offsets = sequence(lit(to_micros(HOUR)), gap_micros - 1, lit(to_micros(HOUR)))
    temperature_delta = (
        (col("avg_temperature_c") - col("from_c")) * col("step") / gap_micros
    )
    # Explode each row into the original (null step) plus one row per hour to fill before it.
    return (
        assign_overlapping_slices(
            hourly_temperatures(gold), "hour_start", lookback, HOURLY_SLICE_WIDTH
        )
        .withColumns(
            {
                "from_hour": lag("hour_start").over(window),
                "from_c": lag("avg_temperature_c").over(window),
            }
        )
        .filter(OWN)
        .withColumn("steps", when(is_fillable_gap, offsets).otherwise(array()))
        .withColumn("step", explode(array_prepend("steps", None)))
        .select(
            "city",
            coalesce(
                timestamp_micros(unix_micros("from_hour") + col("step")), "hour_start"
            ).alias("hour_start"),
            coalesce(col("from_c") + temperature_delta, "avg_temperature_c").alias(
                "temperature_c"
            ),
            col("step").isNotNull().alias("interpolated"),
        )
    )


def temperature_smoothing(
    gold: DataFrame, half_life: timedelta = 6 * HOUR
) -> DataFrame:
    """Compute each city's exponentially smoothed temperature, allowing for irregular intervals.

    The recurrence ``s = w * s_prev + (1 - w) * x`` unrolls into a sum of each row's contribution
    ``(1 - w) * x``, halved for every elapsed half-life. This is computed as a cumulative sum of
    contributions scaled up by a time-based factor, divided by the current row's factor. Each slice
    is summed independently, then corrected using the final smoothed value of the previous slice.
    """
    slice_width = _HALF_LIVES_PER_SLICE * half_life
    window = sliced_window("hour_start", "city")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elapsed_micros = micros_between(
        first("hour_start").over(cumulative_window), "hour_start"
    )
    weight = col("scale") - lag("scale", 1, 0.0).over(window)
    partial_sums_df = (
        hourly_temperatures(gold)
        .withColumn(SLICE, time_bucket_index("hour_start", slice_width))
        .withColumn("scale", F.pow(2.0, elapsed_micros / to_micros(half_life)))
        .withColumn("share", weight * col("avg_temperature_c"))
        .withColumn("total", F.sum("share").over(cumulative_window))
    )
    smoothed = ((col("total") + col("carried")) / col("scale")).alias("smoothed_c")
    joined_df = partial_sums_df.join(
        _compute_slice_carryover(partial_sums_df, half_life), ["city", SLICE]
    )
    return joined_df.select("city", "hour_start", "avg_temperature_c", smoothed)


def _compute_slice_carryover(
    partial_sums_df: DataFrame, half_life: timedelta
) -> DataFrame:
    """Compute the difference between each slice's first smoothed value and first temperature.

    The recurrence is applied sequentially to each city's slices, which are months long by default.
    """
    boundaries_df = partial_sums_df.groupBy("city", SLICE).agg(
        F.min("hour_start").alias("opened_at"),
        min_by("avg_temperature_c", "hour_start").alias("opening"),
        F.max("hour_start").alias("closed_at"),
        max_by("total", "hour_start").alias("total"),
        F.max("scale").alias("scale"),
        lit(0.0).alias("carried"),
    )

    def append_slice(acc: Column, curr: Column) -> Column:
        prev = try_element_at(acc, lit(-1))
        prev_smoothed = (prev["total"] + prev["carried"]) / prev["scale"]
        half_lives = micros_between(prev["closed_at"], curr["opened_at"]) / to_micros(
            half_life
        )
        carryover = F.pow(0.5, half_lives) * (prev_smoothed - curr["opening"])
        return array_append(
            acc, curr.withField("carried", coalesce(carryover, lit(0.0)))
        )

    sorted_slices = sort_array(collect_list(struct(*boundaries_df.columns)))
    empty_array = array().cast(ArrayType(boundaries_df.schema.toNullable()))
    slices_df = boundaries_df.groupBy("city").agg(
        aggregate(sorted_slices, empty_array, append_slice).alias("slices")
    )
    return slices_df.select(inline("slices")).select("city", SLICE, "carried")
