"""Report entry points, each taking the root directory of a lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import observations, proximity
from barolake.reports import climate, dashboards, maps, series
from barolake.sources.dataset import Dataset


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's hourly weather directly from Silver."""
    return observations.aggregate_hourly(Dataset(spark, data_dir).silver)


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's time range and city hour count."""
    return dashboards.coverage(Dataset(spark, data_dir).gold)


def gold_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's time range and hour count per city, sorted by city."""
    return dashboards.coverage(Dataset(spark, data_dir).gold, "city").orderBy("city")


def temperature_evolution(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 9, 1),
    end: date = date(2026, 9, 3),
) -> DataFrame:
    """Return each city's hourly temperature series over a date range."""
    return dashboards.temperature_evolution(Dataset(spark, data_dir).gold, start, end)


def temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily mean temperatures of the five cities with the most hourly records."""
    gold = Dataset(spark, data_dir).gold
    return dashboards.temperature_comparison(
        gold, dashboards.top_cities_by_coverage(gold, 5)
    )


def humidity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily mean humidity."""
    return dashboards.humidity_daily(Dataset(spark, data_dir).gold)


def precipitation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily precipitation total."""
    return dashboards.precipitation_daily(Dataset(spark, data_dir).gold)


def wind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily mean and peak wind speed."""
    return dashboards.wind_daily(Dataset(spark, data_dir).gold)


def historical_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's weekly and monthly temperatures and precipitation."""
    return dashboards.historical_trend(Dataset(spark, data_dir).gold)


def daily_city_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten warmest and ten coldest cities."""
    return dashboards.daily_city_extremes(Dataset(spark, data_dir).gold)


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily modal weather code, apparent temperature, rain, cloud and pressure."""
    return climate.daily_conditions(Dataset(spark, data_dir).silver)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and speed per city and compass sector."""
    return climate.wind_rose(Dataset(spark, data_dir).silver)


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 5th, 50th and 95th temperature percentiles."""
    return climate.temperature_percentiles(Dataset(spark, data_dir).silver)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature mean, median and standard deviation per city and hour of day."""
    return climate.diurnal_profile(Dataset(spark, data_dir).gold)


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's heating and cooling degree days per month."""
    return climate.degree_days(Dataset(spark, data_dir).gold)


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's linear temperature trend."""
    return climate.temperature_trend(Dataset(spark, data_dir).gold)


def rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour mean temperature, precipitation and peak wind per city hour."""
    return series.rolling_24h(Dataset(spark, data_dir).gold)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature anomalies relative to the baseline for the city and hour of day."""
    return series.temperature_anomalies(Dataset(spark, data_dir).gold)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's periods of continuous precipitation."""
    return series.rain_spells(Dataset(spark, data_dir).gold)


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly temperature series with short gaps interpolated."""
    return series.gap_interpolation(Dataset(spark, data_dir).gold)


def temperature_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature series, exponentially smoothed with a six-hour half-life."""
    return series.temperature_smoothing(Dataset(spark, data_dir).gold)


def nearest_cities(
    spark: SparkSession, data_dir: str, count: int = 5, max_km: float = 100.0
) -> DataFrame:
    """Return each city's nearest neighbours, for use as fallbacks when its own feed fails."""
    cities = proximity.get_city_sites(Dataset(spark, data_dir).locations)
    return proximity.find_nearest_neighbours(cities, count, max_km)


def grid_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature and precipitation on a one-degree grid."""
    data = Dataset(spark, data_dir)
    return maps.grid_daily_weather(data.gold, data.locations)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation systems across cities and hours."""
    data = Dataset(spark, data_dir)
    return maps.rain_systems(data.gold, data.locations)


def neighbour_gap_fill(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Impute each city's missing hourly temperatures from its five nearest neighbours."""
    neighbours = nearest_cities(spark, data_dir).drop("place")
    return maps.neighbour_gap_fill(Dataset(spark, data_dir).gold, neighbours, min_hours)


def climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly frost days, summer days, tropical nights and precipitation indices by city."""
    return climate.climate_indices(Dataset(spark, data_dir).gold)
