"""Queries that train a model on the data lake, save it to a new workspace and return its output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barolake.frames import materialize
from barolake.models import clusters, faults, felt_temperature, rain, temperature
from barolake.session import new_workspace_path
from barolake.sources.dataset import Dataset

_CUTOFF = datetime(2026, 9, 1, tzinfo=UTC)


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Return three-hour-ahead temperature forecasts and actuals from ``cutoff`` onwards."""
    gold = Dataset(spark, data_dir).gold
    forecasts, _metrics = temperature.train(
        gold, cutoff, new_workspace_path(spark, "temperature-model")
    )
    return forecasts


def temperature_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full Gold table and forecast the next three hours for each city."""
    gold = Dataset(spark, data_dir).gold
    model_path = new_workspace_path(spark, "temperature-model")
    model = temperature.fit(
        materialize(temperature.build_forecast_examples(gold)), model_path
    )
    return temperature.forecast_next_hours(gold, model)


def rain_next_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Return next-hour precipitation probabilities and actuals from ``cutoff`` onwards."""
    gold = Dataset(spark, data_dir).gold
    forecasts, _metrics = rain.train(
        gold, cutoff, new_workspace_path(spark, "rain-model")
    )
    return forecasts


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute apparent temperature in live observations using a model trained on historical data."""
    dataset = Dataset(spark, data_dir)
    model_path = new_workspace_path(spark, "felt-temperature-model")
    imputed, _metrics = felt_temperature.train(
        dataset.silver_history, dataset.silver_live, model_path
    )
    return imputed


def climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return each city's long-term averages and climate cluster assignment."""
    gold = Dataset(spark, data_dir).gold
    return clusters.cluster_cities(
        gold, new_workspace_path(spark, "climate-centres"), k
    )


def observation_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's anomaly score and, for anomalies, the suspect measure."""
    return faults.train(
        Dataset(spark, data_dir).silver, new_workspace_path(spark, "fault-model")
    )
