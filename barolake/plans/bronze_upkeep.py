"""Bronze maintenance: ingest missing messages and quarantine rows that Silver rejects."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod

from barolake import schemas
from barolake.operators.events import parse_events, rejection_reason, to_bronze
from barolake.sources.lake import bronze_table
from barolake.sources.table import Table
from barolake.sources.topics import Topic

log = logging.getLogger(__name__)

# Kafka partitions are grouped into at most this many buckets, each with one minimum offset.
_MAX_OFFSET_BOUNDS = 256


def catch_up(spark: SparkSession, topic: Topic, bronze_path: str) -> DataFrame:
    """Append topic messages missing from Bronze and return the appended rows.

    Progress is derived from Bronze itself, so this needs no checkpoint and also fills offset gaps.
    """
    join_keys = list(schemas.MESSAGE_KEY)
    bronze = bronze_table(spark, bronze_path).finish_writes()
    ingested_at = lit(datetime.now(UTC))
    messages = to_bronze(topic.read()).withColumn("ingested_at", ingested_at)
    existing_keys = (
        bronze.read().filter(_min_offset_filter(messages)).select(*join_keys).distinct()
    )
    bronze.append(messages.join(existing_keys, join_keys, "left_anti"))
    appended_rows = bronze.read().filter(col("ingested_at") == ingested_at)
    log.info("landed %d missing messages in %s", appended_rows.count(), bronze_path)
    return appended_rows


def _min_offset_filter(messages: DataFrame) -> Column:
    """Build a predicate that prunes old Bronze rows, past broker retention, before the join."""
    bucket = pmod("kafka_partition", lit(_MAX_OFFSET_BOUNDS))
    min_offsets = dict(messages.groupBy(bucket).agg(F.min("kafka_offset")).collect())
    if not min_offsets:
        return lit(False)
    lower_bounds = map_from_arrays(
        lit(list(min_offsets)), lit(list(min_offsets.values()))
    )
    offset = col("kafka_offset")
    return (offset >= min(min_offsets.values())) & (offset >= lower_bounds[bucket])


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid Bronze rows, partitioned by ``reason``."""
    schema = schemas.schema_of(schemas.BRONZE, reason=schemas.TEXT)
    return Table(spark, path, schema, partition_by="reason", sort_by=["ingested_at"])


def quarantine_invalid(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> dict[str, int]:
    """Quarantine Bronze rows that fail Silver validation and return row counts by reason."""
    rejected = (
        parse_events(bronze_table(spark, bronze_path).read(), fields=())
        .withColumn("reason", rejection_reason())
        .filter(col("reason").isNotNull())
    )
    quarantine = quarantine_table(spark, quarantine_path)
    quarantine.overwrite(rejected)
    counts = dict(quarantine.read().groupBy("reason").count().collect())
    log.info("quarantined Bronze rows by reason: %s", counts)
    return counts
