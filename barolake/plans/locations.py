"""SCD Type 2 history of city labels and coordinates. The location list has only current values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from barolake import schemas
from barolake.functions.measures import is_finite
from barolake.operators.sequences import with_preceding_aggregates
from barolake.sources.lake import SilverFolders
from barolake.sources.table import Table

LOCATION_VERSION_SCHEMA = schemas.schema_of(
    schemas.schema_of(city=schemas.TEXT, version=schemas.INT),
    schemas.select_fields(schemas.SILVER, "display_name", "latitude", "longitude"),
    valid_from=schemas.INSTANT,
    valid_to=schemas.INSTANT,
    observations=schemas.LONG,
)


def history_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, LOCATION_VERSION_SCHEMA)


def rebuild_history(
    spark: SparkSession, silver: SilverFolders, history_path: str
) -> None:
    """Overwrite the history table with ``build_location_versions`` applied to all of Silver."""
    history_table(spark, history_path).overwrite(
        build_location_versions(silver.read(spark))
    )


def build_location_versions(silver: DataFrame) -> DataFrame:
    """Return one row per collection period in which a city's label and position were unchanged.

    Missing labels and positions are forward-filled. The current version has a null ``valid_to``.
    """
    has_coordinates = is_finite("latitude") & is_finite("longitude")
    position = when(has_coordinates, struct("latitude", "longitude"))
    snapshots = (
        silver.dropna(subset=["city", "collected_at"])
        .groupBy("city", "collected_at")
        .agg(
            F.max("display_name").alias("label"),
            F.max(position).alias("position"),
            count("*").alias("rows"),
        )
    )

    def to_timestamped_value(name: str) -> Column:
        return when(isnotnull(name), struct("collected_at", col(name).alias("value")))

    last_value_aggs = {
        f"last_{name}": (F.max, to_timestamped_value(name))
        for name in ("label", "position", "rows")
    }
    forward_filled = {
        name: coalesce(name, f"last_{name}.value") for name in ("label", "position")
    }
    same_label, same_position = (
        equal_null(name, f"last_{name}.value") for name in forward_filled
    )
    is_unchanged = isnotnull("last_rows") & same_label & same_position
    flagged_snapshots = (
        with_preceding_aggregates(snapshots, ["city"], "collected_at", last_value_aggs)
        .withColumns(forward_filled)
        .withColumn("starts", (~is_unchanged).cast("int"))
        .drop(*last_value_aggs)
    )
    versions = (
        with_preceding_aggregates(
            flagged_snapshots,
            ["city"],
            "collected_at",
            {"started": (F.sum, col("starts"))},
        )
        .groupBy(
            "city", (zeroifnull("started") + col("starts")).cast("int").alias("version")
        )
        .agg(
            F.max("label").alias("display_name"),
            *[
                F.max(f"position.{name}").alias(name)
                for name in ("latitude", "longitude")
            ],
            F.min("collected_at").alias("valid_from"),
            F.sum("rows").alias("observations"),
        )
    )
    end_times = versions.select("city", col("version") - 1, "valid_from")
    end_times = end_times.toDF("city", "version", "valid_to")
    return versions.join(end_times, ["city", "version"], "left").select(
        *LOCATION_VERSION_SCHEMA.names
    )
