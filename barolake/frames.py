"""Generic helpers for materializing, caching and sizing DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from barolake.session import new_workspace_path, setting
from barolake.sources.files import StoragePath

_ROW_GROUP_BYTES = 128 * 2**20
_BROADCAST_THRESHOLD_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back, so it survives executor loss.

    This also gives Spark size statistics, so it can join a small result to a large table without
    shuffling the latter. Upstream shuffle files are no longer needed and are cleaned up
    immediately. The materialized data is deleted when the application exits.
    """
    path = new_workspace_path(df.sparkSession, "step")
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    StoragePath(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized ``df`` of at most 16 MiB, at ``row_bytes`` per row.

    This avoids shuffling a wide table to join it with a narrow one. The size is summed over the
    rows because file size is a poor estimate. No hint is added if the table is larger or automatic
    broadcast joins are disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    size_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if size_bytes <= _BROADCAST_THRESHOLD_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work, such as JSON parsing.

    Parquet compresses JSON so well that a single row group, which only one task can read, may take
    minutes to parse. Larger inputs already have many row groups and are not shuffled. Streaming
    DataFrames have no size estimate and are returned unchanged.
    """
    if df.isStreaming or estimate_size_bytes(df) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_null_row_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with a single all-null row."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*null_columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_null_row_df(spark, schema).limit(0)
