"""Dashboard tables built from Gold.

Multi-hour means are averages of the hourly means. They are not weighted by ``records_count``,
because it also counts observations where the measure is missing.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from barolake.functions.measures import valid_temperature_or_null
from barolake.functions.times import is_timestamp_in_period


def group_by_city_day(gold: DataFrame) -> GroupedData:
    """Group Gold by ``city`` and UTC ``observation_date``."""
    return gold.groupBy("city", to_date("hour_start").alias("observation_date"))


def coverage(gold: DataFrame, *group_cols: str) -> DataFrame:
    """Return Gold's time range and city hour count, overall or per group."""
    return gold.groupBy(*group_cols).agg(
        F.min("hour_start").alias("first_record"),
        F.max("hour_start").alias("last_record"),
        F.count("*").alias("total_records"),
    )


def temperature_evolution(gold: DataFrame, start: date, end: date) -> DataFrame:
    """Return hourly temperatures for the dates ``start`` to ``end``, sorted by city and hour."""
    return (
        gold.filter(is_timestamp_in_period(col("hour_start"), start, end))
        .select(
            "city",
            "hour_start",
            "avg_temperature_c",
            "min_temperature_c",
            "max_temperature_c",
        )
        .orderBy("city", "hour_start")
    )


def top_cities_by_coverage(gold: DataFrame, count: int) -> list[str | None]:
    """Return the ``count`` cities with the most hours, ties broken by name, padded with None."""
    top = gold.groupBy("city").count().orderBy(desc("count"), "city").take(count)
    return [row.city for row in top] + [None] * (count - len(top))


def temperature_comparison(gold: DataFrame, cities: Sequence[str | None]) -> DataFrame:
    """Pivot the daily mean temperatures of ``cities`` into numbered columns."""
    names = {
        index: lit(city).cast("string") for index, city in enumerate(cities, start=1)
    }
    means = {
        f"temperature_{index}": avg(when(col("city") == name, col("avg_temperature_c")))
        for index, name in names.items()
    }
    labels = [name.alias(f"city_{index}") for index, name in names.items()]
    return (
        gold.filter(col("city").isin(*names.values()))
        .groupBy(to_date("hour_start").alias("observation_date"))
        .agg(*[mean.alias(column) for column, mean in means.items()])
        .select("observation_date", *labels, *means)
    )


def humidity_daily(gold: DataFrame) -> DataFrame:
    """Return each city's daily mean humidity and the count of non-null hourly values."""
    return group_by_city_day(gold).agg(
        avg("avg_humidity_pct").alias("avg_humidity_pct"),
        F.count("avg_humidity_pct").alias("hours_counted"),
    )


def precipitation_daily(gold: DataFrame) -> DataFrame:
    """Return each city's daily precipitation total and the count of non-null hourly values."""
    return group_by_city_day(gold).agg(
        _precipitation_total(), F.count("total_precipitation_mm").alias("hours_counted")
    )


def wind_daily(gold: DataFrame) -> DataFrame:
    """Return each city's daily mean and peak wind speed."""
    return group_by_city_day(gold).agg(
        avg("avg_wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("max_wind_speed_kmh").alias("max_wind_speed_kmh"),
    )


def historical_trend(
    gold: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate temperature and precipitation by city and period for all ``grains`` in one scan."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("hour_start", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        gold.select("*", inline(array(*periods)))
        .groupBy("grain", "city", "period_start")
        .agg(
            avg("avg_temperature_c").alias("avg_temperature_c"),
            F.min("min_temperature_c").alias("min_temperature_c"),
            F.max("max_temperature_c").alias("max_temperature_c"),
            _precipitation_total(),
            F.count("*").alias("hours_counted"),
        )
    )


def daily_city_extremes(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's warmest and coldest cities. Each task keeps its top N before the shuffle."""
    extremes = {
        "warmest": F.max(valid_temperature_or_null("max_temperature_c")),
        "coldest": F.min(valid_temperature_or_null("min_temperature_c")),
    }
    temperature = col("temperature_c")
    sort_key = when(col("kind") == "warmest", -temperature).otherwise(temperature)
    rank_window = Window.partitionBy("observation_date", "kind").orderBy(
        sort_key, "city"
    )
    return (
        group_by_city_day(gold)
        .agg(*[extreme.alias(kind) for kind, extreme in extremes.items()])
        .unpivot(["observation_date", "city"], list(extremes), "kind", "temperature_c")
        .filter(temperature.isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("observation_date", "kind", "place", "city", "temperature_c")
    )


def _precipitation_total() -> Column:
    return coalesce(F.sum("total_precipitation_mm"), lit(0.0)).alias(
        "total_precipitation_mm"
    )
