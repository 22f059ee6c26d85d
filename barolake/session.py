"""Spark session configuration and scratch space shared by all executors."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# All hours and dates are UTC. Adaptive query execution splits skewed keys and dates.
# JSON objects with duplicate keys are still valid JSON and must parse.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Timestamps stored as microseconds have min/max statistics, so time filters can skip row groups.
# RocksDB keeps streaming state on disk, and its changelog keeps each batch's checkpoint small.
# One megabyte of shuffle data can produce hundreds of output files, so it may need several tasks.
# Arrow batches are capped in bytes to limit Python worker memory usage on wide rows.
PREFERRED_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any preferred settings that are not already set."""
    preferred = dict(PREFERRED_SETTINGS)
    if _is_local_mode(spark):
        preferred |= _local_mode_settings(spark.sparkContext.defaultParallelism)
    unset = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_SETTINGS | unset).items():
        spark.conf.set(key, value)
    return spark


def _local_mode_settings(num_cores: int) -> dict[str, str]:
    """Return settings for fewer, smaller tasks and a checkpoint manager suited to local disk."""
    return {
        SHUFFLE_PARTITIONS_KEY: str(num_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data. Only local mode may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barolake-"))
    return spark.sparkContext.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/barolake/{label}-{uuid.uuid4().hex}"
