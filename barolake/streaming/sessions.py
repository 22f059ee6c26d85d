"""Sessionize each feed's messages into periods of continuous delivery.

A late message can merge two existing sessions, so no session is ever final. Spark's session windows
would have to keep all sessions in state and rewrite them in every batch. Instead, the output table
serves as the state: it is partitioned by session end hour, and each batch recomputes only the
affected sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.frames import cached
from barolake.functions.times import format_hour, time_bucket_index
from barolake.sources.lake import bronze_table
from barolake.sources.table import Table
from barolake.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream

SESSION_GAP = timedelta(minutes=10)

SESSION_SCHEMA = schemas.schema_of(
    event_key=schemas.TEXT,
    first_at=schemas.INSTANT,
    last_at=schemas.INSTANT,
    messages=schemas.LONG,
)


def sessions_table(spark: SparkSession, path: str) -> Table:
    schema = schemas.schema_of(SESSION_SCHEMA, last_hour=schemas.TEXT)
    return Table(spark, path, schema, "last_hour", sort_by=["event_key", "first_at"])


def build_partial_sessions(bronze: DataFrame, silence: timedelta) -> DataFrame:
    """Pre-aggregate each key's messages into time buckets of length ``silence``.

    A bucket is too short to contain a session gap. This yields one row per key and bucket
    regardless of message volume, with most of the reduction happening before the shuffle.
    """
    return (
        bronze.filter(col("event_key").isNotNull())
        .groupBy("event_key", time_bucket_index("kafka_timestamp", silence))
        .agg(
            F.min("kafka_timestamp").alias("first_at"),
            F.max("kafka_timestamp").alias("last_at"),
            count("*").alias("messages"),
        )
        .select(*SESSION_SCHEMA.names)
    )


def merge_sessions(partial_sessions: DataFrame, silence: timedelta) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``silence`` apart."""
    window = Window.partitionBy("event_key").orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_silence", col("first_at") > previous_max_end + silence
        )
        .withColumn("session", count_if("after_silence").over(window))
        .groupBy("event_key", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def start_feed_sessions(
    spark: SparkSession,
    bronze_path: str,
    table_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    silence: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per session. A gap longer than ``silence`` starts a new session."""
    table = sessions_table(spark, table_path)

    def upsert_sessions(batch: DataFrame, write_id: str) -> None:
        with cached(build_partial_sessions(batch, silence)) as incoming:
            (min_hour,) = incoming.agg(format_hour(F.min("first_at") - silence)).first()
            if min_hour is None:
                return
            existing = table.finish_writes().read().filter(col("last_hour") >= min_hour)
            with cached(
                _find_affected_sessions(existing, incoming, silence)
            ) as affected:
                merged = merge_sessions(
                    affected.select(*SESSION_SCHEMA.names).union(incoming), silence
                )
                merged = merged.withColumn("last_hour", format_hour("last_at"))
                hours = table.partitions_of(merged.union(affected))
                unchanged = table.read(hours).join(
                    affected, ["event_key", "first_at"], "left_anti"
                )
                table.replace(merged.unionByName(unchanged), hours, write_id)

    messages = (
        bronze_table(spark, bronze_path).stream().select("event_key", "kafka_timestamp")
    )
    return start_stream(messages, upsert_sessions, checkpoint, interval_seconds)


def _find_affected_sessions(
    sessions: DataFrame, incoming: DataFrame, silence: timedelta
) -> DataFrame:
    """Return the sessions within ``silence`` of an incoming partial session with the same key."""
    bounds = incoming.select(
        "event_key", col("first_at") - silence, col("last_at") + silence
    )
    overlaps = expr("event_key = key AND last_at >= since AND first_at <= until")
    return sessions.join(bounds.toDF("key", "since", "until"), overlaps, "left_semi")
