"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barolake.frames import estimate_size_bytes
from barolake.functions.times import to_micros
from barolake.session import SHUFFLE_PARTITIONS_KEY, setting

DEFAULT_INTERVAL_SECONDS = 30
# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None
_INPUT_BYTES_PER_STATE_PARTITION = 16 * 2**20

# Writes one micro-batch. The write ID stays the same when the batch is retried after a restart.
BatchWriter = Callable[[DataFrame, str], object]


def apply_watermark(
    df: DataFrame, time_column: str, lateness: timedelta | None
) -> DataFrame:
    """Set a watermark on ``time_column`` with a delay of ``lateness``. None sets no watermark."""
    if lateness is None:
        return df
    return df.withWatermark(time_column, f"{to_micros(lateness)} microseconds")


def limit_state_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Limit the state partitions of streams started in this context, based on the size of ``df``.

    Each partition writes files in every micro-batch, and AQE cannot coalesce them. The checkpoint
    fixes the partition count permanently, so use this only for streams whose input will not grow.
    """
    spark = df.sparkSession
    needed = estimate_size_bytes(df) // _INPUT_BYTES_PER_STATE_PARTITION
    cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    return setting(
        spark, SHUFFLE_PARTITIONS_KEY, str(min(max(needed, cores), int(configured)))
    )


def start_stream(
    df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    interval_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_writer`` on each micro-batch, resuming from ``checkpoint`` if it exists."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is a new write.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # A stateful query disables AQE in its own session. The stateful part of the batch is
        # already planned, so re-enable AQE to let the write split skewed keys and dates.
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            batch_writer(batch, f"{query_id}-{batch_id}")

    if interval_seconds is AVAILABLE_NOW:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{interval_seconds} seconds"}
    return (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
