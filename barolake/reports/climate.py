"""Climate statistics per city: daily conditions, winds, thresholds and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    lag,
    lit,
    median,
    percentile_approx,
    regr_slope,
    stddev_samp,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from barolake.functions.measures import (
    finite_or_null,
    is_positive,
    is_valid_temperature,
    round_for_comparison,
)
from barolake.operators.observations import filter_with_city_and_time
from barolake.reports.dashboards import group_by_city_day

_COMPASS_SECTORS = 16
# Thresholds for the standard climate extremes indices.
_FROST_C = 0.0
_TROPICAL_NIGHT_C = 20.0
_SUMMER_DAY_C = 25.0
_WET_DAY_MM = 1.0
# The rank error of percentile_approx is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 1000


def daily_conditions(silver: DataFrame) -> DataFrame:
    """Aggregate the measures that Gold omits, per city and day.

    Pre-aggregating by weather code lets the second aggregation find the mode with a simple max.
    """
    day = to_date("observed_at").alias("observation_date")
    per_code = (
        filter_with_city_and_time(silver)
        .groupBy("city", day, finite_or_null("weather_code").alias("code"))
        .agg(
            count("*").alias("rows"),
            F.min(finite_or_null("apparent_temperature_c")).alias("felt_low"),
            F.max(finite_or_null("apparent_temperature_c")).alias("felt_high"),
            F.sum(finite_or_null("rain_mm")).alias("rain"),
            F.sum(finite_or_null("cloud_cover_pct")).alias("cloud_sum"),
            count(finite_or_null("cloud_cover_pct")).alias("cloud_rows"),
            F.sum(finite_or_null("surface_pressure_hpa")).alias("pressure_sum"),
            count(finite_or_null("surface_pressure_hpa")).alias("pressure_rows"),
        )
    )
    most_frequent_code = F.max(when(col("code").isNotNull(), struct("rows", "code")))[
        "code"
    ]
    avg_pressure = try_divide(F.sum("pressure_sum"), F.sum("pressure_rows"))
    return per_code.groupBy("city", "observation_date").agg(
        F.sum("rows").alias("observations"),
        most_frequent_code.alias("main_weather_code"),
        F.min("felt_low").alias("min_apparent_temperature_c"),
        F.max("felt_high").alias("max_apparent_temperature_c"),
        coalesce(F.sum("rain"), lit(0.0)).alias("total_rain_mm"),
        try_divide(F.sum("cloud_sum"), F.sum("cloud_rows")).alias(
            "avg_cloud_cover_pct"
        ),
        avg_pressure.alias("avg_surface_pressure_hpa"),
    )


def wind_rose(silver: DataFrame) -> DataFrame:
    """Return wind frequency and speed per city and compass sector.

    Calm observations are excluded because they have no direction.
    """
    width = 360 / _COMPASS_SECTORS
    direction = col("wind_direction_deg")
    sector = (floor((direction + width / 2) / width) % _COMPASS_SECTORS).cast("int")
    speed_aggs = {"avg_wind_speed_kmh": avg, "max_wind_speed_kmh": F.max}
    city_total = F.sum("observations").over(Window.partitionBy("city"))
    return (
        silver.filter(col("city").isNotNull())
        .filter(direction.between(0, 360) & is_positive("wind_speed_kmh"))
        .groupBy("city", sector.alias("sector"))
        .agg(
            count("*").alias("observations"),
            *[
                agg_func("wind_speed_kmh").alias(name)
                for name, agg_func in speed_aggs.items()
            ],
        )
        .withColumn("share", col("observations") / city_total)
        .select("city", "sector", "observations", "share", *speed_aggs)
    )


def temperature_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate each city's 5th, 50th and 95th temperature percentiles using mergeable sketches."""
    quantiles = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    estimates = percentile_approx(
        "temperature_c", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        silver.filter(col("city").isNotNull() & is_valid_temperature("temperature_c"))
        .groupBy("city")
        .agg(
            count("*").alias("observations"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def diurnal_profile(gold: DataFrame) -> DataFrame:
    """Return temperature statistics per city and hour of day. Each group has one value per day."""
    return (
        gold.filter(is_valid_temperature("avg_temperature_c"))
        .groupBy("city", hour("hour_start").alias("hour_of_day"))
        .agg(
            count("*").alias("samples"),
            avg("avg_temperature_c").alias("mean_c"),
            median("avg_temperature_c").alias("median_c"),
            stddev_samp("avg_temperature_c").alias("stddev_c"),
        )
    )


def degree_days(gold: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Return heating and cooling degree days per city and month, relative to ``base_c``."""
    excess = col("day_c") - base_c
    return (
        _daily_mean_temperatures(gold)
        .groupBy("city", trunc("observation_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days_counted"),
            F.sum(greatest(-excess, lit(0.0))).alias("heating_degree_days"),
            F.sum(greatest(excess, lit(0.0))).alias("cooling_degree_days"),
        )
    )


def temperature_trend(gold: DataFrame, min_hours: int = 18) -> DataFrame:
    """Return the least-squares slope of each city's daily mean temperatures.

    Days with fewer than ``min_hours`` valid hours are excluded because they would bias the slope.
    """
    return (
        _daily_mean_temperatures(gold)
        .filter(col("hours") >= min_hours)
        .groupBy("city")
        .agg(
            count("*").alias("days_counted"),
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
            avg("day_c").alias("mean_c"),
            regr_slope("day_c", unix_date("observation_date")).alias("slope_c_per_day"),
        )
        .filter(col("days_counted") >= 2)
    )


def _daily_mean_temperatures(gold: DataFrame) -> DataFrame:
    return group_by_city_day(
        gold.filter(is_valid_temperature("avg_temperature_c"))
    ).agg(avg("avg_temperature_c").alias("day_c"), count("*").alias("hours"))


def climate_indices(gold: DataFrame, min_hours: int = 18) -> DataFrame:
    """Return each city's monthly extremes indices for days with at least ``min_hours`` valid hours.

    Dry spells reset at month boundaries, but the wettest five-day period may begin in the previous
    month. The windows contain one row per day.
    """
    precipitation = col("amount")
    day = unix_date("observation_date")
    valid_hours = gold.filter(
        is_valid_temperature("min_temperature_c")
        & is_valid_temperature("max_temperature_c")
        & (finite_or_null("total_precipitation_mm") >= 0)
    )
    daily_stats = group_by_city_day(valid_hours).agg(
        count("*").alias("hours"),
        F.min("min_temperature_c").alias("low"),
        F.max("max_temperature_c").alias("high"),
        round_for_comparison(F.sum("total_precipitation_mm")).alias("amount"),
    )
    five_day_window = Window.partitionBy("city").orderBy(day).rangeBetween(-4, 0)
    five_day_total = when(
        count("*").over(five_day_window) == 5,
        F.sum(precipitation).over(five_day_window),
    )
    month_window = Window.partitionBy("city", "month_start").orderBy(day)
    is_dry = precipitation < _WET_DAY_MM
    is_run_start = ~lag(when(is_dry, day)).over(month_window).eqNullSafe(day - 1)
    return (
        daily_stats.filter(col("hours") >= min_hours)
        .withColumn("total", five_day_total)
        .withColumn("month_start", trunc("observation_date", "month"))
        .withColumn("run_start", when(is_run_start, day))
        .withColumn(
            "dry_days", when(is_dry, day - F.max("run_start").over(month_window) + 1)
        )
        .groupBy("city", "month_start")
        .agg(
            count("*").alias("days_counted"),
            count_if(col("low") < _FROST_C).alias("frost_days"),
            count_if(col("low") > _TROPICAL_NIGHT_C).alias("tropical_nights"),
            count_if(col("high") > _SUMMER_DAY_C).alias("summer_days"),
            count_if(~is_dry).alias("wet_days"),
            zeroifnull(F.max("dry_days")).cast("long").alias("longest_dry_days"),
            F.max("total").alias("max_5day_mm"),
        )
    )
