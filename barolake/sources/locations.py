"""Load the locations to collect weather data for."""

import yaml
from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.sources.files import StoragePath


def load_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read locations from a Parquet table or a hand-written YAML file with a ``cities`` list.

    Raise if the list is missing or empty, since a job would otherwise silently process nothing.
    """
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"there is no location list at {path}")
    if path.endswith((".yaml", ".yml")):
        locations_df = _load_yaml_locations(spark, path)
    else:
        locations_df = spark.read.schema(schemas.LOCATION).parquet(path)
    if locations_df.isEmpty():
        raise ValueError(f"the location list at {path} is empty")
    return locations_df


def _load_yaml_locations(spark: SparkSession, path: str) -> DataFrame:
    text_row = spark.read.text(path, wholetext=True).first()
    config = (text_row and yaml.safe_load(text_row.value)) or {}

    def to_row(default_id: int, entry: dict) -> tuple:
        coordinates = [entry.get("latitude"), entry.get("longitude")]
        return (
            entry.get("location_id", default_id),
            entry.get("name"),
            entry.get("display_name"),
            *[None if value is None else float(value) for value in coordinates],
        )

    rows = [
        to_row(index, entry)
        for index, entry in enumerate(config.get("cities") or [], start=1)
    ]
    return spark.createDataFrame(rows, schemas.LOCATION)
