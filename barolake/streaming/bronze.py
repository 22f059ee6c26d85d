"""Ingest the topic into Bronze, from which everything downstream can be replayed."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barolake.operators.events import to_bronze
from barolake.sources.lake import bronze_table
from barolake.sources.topics import Topic
from barolake.streaming.runner import DEFAULT_INTERVAL_SECONDS, start_stream


def start_bronze(
    spark: SparkSession,
    topic: Topic,
    bronze_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append every message exactly once, unparsed, so that malformed payloads are preserved."""
    bronze = bronze_table(spark, bronze_path)
    return start_stream(
        to_bronze(topic.subscribe()), bronze.append, checkpoint, interval_seconds
    )
