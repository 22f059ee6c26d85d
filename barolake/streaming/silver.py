"""Parse, validate and deduplicate the Bronze stream into Silver."""

from collections.abc import Iterator, Mapping
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.operators.events import (
    LATENESS_LIMIT,
    get_first_arrivals,
    parse_valid_events,
    with_observation_date,
)
from barolake.operators.observations import LIVE
from barolake.sources.lake import bronze_table, silver_table, sourced_table
from barolake.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    apply_watermark,
    start_stream,
)

WATERMARK_COLUMN = "_clock"
# A new stream's watermark starts at the Unix epoch, which would drop events at or before it. Shift
# event time forward by 2000 years to avoid this. As a result, progress reports show 2026 as 4026.
_WATERMARK_OFFSET = timedelta(days=730_485)

_PUBLICATION_ORDER = ("kafka_timestamp", *schemas.MESSAGE_KEY)


def deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID within each Arrow batch, without a shuffle.

    Spark's streaming deduplication has no map-side step, so all duplicates of an ID would go to one
    task. This keeps the first row with the ID's latest event time: that row is late only if all its
    duplicates are, and it advances the watermark as far as they would.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"].dictionary_encode().indices.to_numpy()
            event_times = batch["observed_at"].cast(pa.int64()).to_numpy()
            latest_first = np.argsort(-event_times, kind="stable")
            _, first_indices = np.unique(ids[latest_first], return_index=True)
            yield batch.take(latest_first[first_indices])

    return events.mapInArrow(deduplicate_batches, events.schema)


def deduplicate(
    events: DataFrame, lateness: timedelta = LATENESS_LIMIT, forget_ids: bool = False
) -> DataFrame:
    """Deduplicate a stream of valid events by ID, keeping the first arrival and dropping late rows.

    Seen IDs stay in on-disk state indefinitely, so an ID reused with a later event time still
    appears only once. If IDs are known to be true hashes, ``forget_ids`` gives the same result
    while bounding the state by the watermark delay.

    Keep the added ``WATERMARK_COLUMN`` until the sink: if it is pruned, no late rows are dropped.
    """
    shifted = deduplicate_within_batches(events).withColumn(
        WATERMARK_COLUMN, col("observed_at") + _WATERMARK_OFFSET
    )
    watermarked = apply_watermark(shifted, WATERMARK_COLUMN, lateness)
    if forget_ids:
        return watermarked.dropDuplicatesWithinWatermark(["event_id"])
    return watermarked.dropDuplicates(["event_id"])


def start_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    lateness: timedelta = LATENESS_LIMIT,
    forget_ids: bool = False,
    stamps: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Append each valid event to Silver once. Offsets, seen IDs and the watermark survive restarts.

    ``stamps`` are extra columns to store with each row, such as the run number.
    """
    bronze = bronze_table(spark, bronze_path).stream()
    events = (
        with_observation_date(parse_valid_events(bronze))
        .select(*schemas.SILVER.names)
        .withColumns(dict(stamps or {}))
    )
    schema = schemas.schema_of(events.schema.toNullable(), source=schemas.TEXT)
    silver = silver_table(spark, silver_path, schema)

    def append_batch(batch: DataFrame, write_id: str) -> None:
        if not silver.append(_mark_live(batch), write_id):
            # The batch was written before a restart, but must still run to add its IDs to state.
            batch.write.format("noop").mode("append").save()

    deduplicated = deduplicate(events, lateness, forget_ids)
    return start_stream(deduplicated, append_batch, checkpoint, interval_seconds)


def start_lossless_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Like ``start_silver``, but accept late events and always keep the earliest published copy.

    The query is stateless: it checks each batch's IDs against the date partitions that the batch
    touches. This is sufficient for events from ``start_ingest``, whose ID determines their date.
    """
    silver = sourced_table(spark, silver_path)

    def append_batch(batch: DataFrame, _write_id: str) -> None:
        silver.append_new(
            _mark_live(get_first_arrivals(batch, _PUBLICATION_ORDER)), ["event_id"]
        )

    bronze = bronze_table(spark, bronze_path).stream()
    return start_stream(bronze, append_batch, checkpoint, interval_seconds)


def _mark_live(events: DataFrame) -> DataFrame:
    """Tag rows as live so that a backfill into the same directory preserves them."""
    return events.withColumn("source", lit(LIVE))
