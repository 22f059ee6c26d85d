"""Tables maintained by streaming aggregations.

Each micro-batch upserts only the groups it changed, so retries are idempotent. The tables are
partitioned by hour, so only the affected hours are rewritten. By default there is no watermark: no
late rows are dropped, and the state holds one row per table row. Setting ``lateness`` bounds the
state, at the cost of dropping rows that arrive behind the watermark.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    pmod,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from barolake import schemas
from barolake.functions.measures import is_positive, round_for_comparison
from barolake.functions.times import format_hour
from barolake.operators.events import (
    parse_events,
    rejection_reason,
    to_bronze,
    parse_valid_events,
)
from barolake.operators.observations import hourly_aggregates, filter_with_city_and_time
from barolake.operators.rules import violation_conditions
from barolake.sources.lake import bronze_table, gold_table, silver_table, with_gold_date
from barolake.sources.table import Table, detect_partition_column
from barolake.sources.topics import Topic
from barolake.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    apply_watermark,
    start_stream,
)

HEAVY_PRECIPITATION_MM = 5.0
CITY_BUCKETS = 64
_QUALITY_STATUSES = ("malformed", "missing_key", "invalid_temperature", "clean")

CONDITIONS_SCHEMA = schemas.select_fields(
    schemas.SILVER, "city", "event_id", "display_name", "observed_at", *schemas.MEASURES
)
MESSAGE_QUALITY_SCHEMA = schemas.schema_of(
    ingest_hour=schemas.INSTANT,
    kafka_topic=schemas.TEXT,
    kafka_partition=schemas.INT,
    **dict.fromkeys(("messages", *_QUALITY_STATUSES), schemas.LONG),
)
PRECIPITATION_WINDOW_SCHEMA = schemas.schema_of(
    city=schemas.TEXT,
    window_start=schemas.INSTANT,
    window_end=schemas.INSTANT,
    total_mm=schemas.DOUBLE,
    wet_readings=schemas.LONG,
    alert=schemas.FLAG,
)


def conditions_table(
    spark: SparkSession, path: str, buckets: int = CITY_BUCKETS
) -> Table:
    """Return the latest-conditions table, hash-partitioned by city.

    The partition column name encodes the bucket count, so an existing table keeps its own count.
    """
    column = detect_partition_column(spark, path) or f"bucket_of_{buckets}"
    schema = schemas.schema_of(CONDITIONS_SCHEMA, **{column: schemas.INT})
    return Table(spark, path, schema, column, sort_by=["city"])


def message_quality_table(spark: SparkSession, path: str) -> Table:
    schema = schemas.schema_of(MESSAGE_QUALITY_SCHEMA, filed_hour=schemas.TEXT)
    return Table(spark, path, schema, "filed_hour")


def precipitation_table(spark: SparkSession, path: str) -> Table:
    schema = schemas.schema_of(PRECIPITATION_WINDOW_SCHEMA, filed_hour=schemas.TEXT)
    return Table(spark, path, schema, "filed_hour", sort_by=["city", "window_start"])


def start_hourly_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each city's hourly aggregates into Gold as observations arrive."""
    observations = filter_with_city_and_time(silver_table(spark, silver_path).stream())
    hourly = (
        apply_watermark(observations, "observed_at", lateness)
        .groupBy("city", window("observed_at", "1 hour"))
        .agg(*hourly_aggregates())
        .withColumns(
            {"hour_start": col("window.start"), "updated_at": current_timestamp()}
        )
        .transform(with_gold_date)
    )
    gold = gold_table(spark, gold_path, new_by_hour=True)
    return _start_upsert_stream(
        hourly, gold, schemas.GOLD_KEY, checkpoint, interval_seconds
    )


def start_latest_conditions(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    buckets: int = CITY_BUCKETS,
) -> StreamingQuery:
    """Upsert each city's latest observation. Revisions replace it; older late arrivals do not.

    Each micro-batch rewrites only the affected buckets. ``buckets`` applies only to a new table.
    """
    table = conditions_table(spark, table_path, buckets)
    num_buckets = int(table.partition_by.removeprefix("bucket_of_"))
    recency_key = struct(
        "observed_at", "kafka_timestamp", "kafka_partition", "kafka_offset"
    )
    reading = struct(*[name for name in CONDITIONS_SCHEMA.names if name != "city"])
    latest = (
        parse_valid_events(to_bronze(topic.subscribe()), CONDITIONS_SCHEMA.names)
        .groupBy("city")
        .agg(max_by(reading, recency_key).alias("latest"))
        .select("city", "latest.*")
        .withColumn(table.partition_by, pmod(F.hash("city"), lit(num_buckets)))
    )
    return _start_upsert_stream(latest, table, ["city"], checkpoint, interval_seconds)


def start_quality_monitor(
    spark: SparkSession,
    bronze_path: str,
    table_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Count messages by quality status per hour and Kafka partition, before Silver filters them."""
    quality_status = (
        when(col("reason").isin("no_payload", "not_an_object"), "malformed")
        .when(col("reason").isNotNull(), "missing_key")
        .when(violation_conditions()["invalid_temperature"], "invalid_temperature")
        .otherwise("clean")
    )
    bronze = bronze_table(spark, bronze_path).stream()
    status_counts = (
        parse_events(
            apply_watermark(bronze, "ingested_at", lateness), ["temperature_c"]
        )
        .withColumn("reason", rejection_reason())
        .withColumn("verdict", quality_status)
        .groupBy(window("ingested_at", "1 hour"), "kafka_topic", "kafka_partition")
        .agg(
            count("*").alias("messages"),
            *[
                count_if(col("verdict") == name).alias(name)
                for name in _QUALITY_STATUSES
            ],
        )
        .withColumn("ingest_hour", col("window.start"))
        .withColumn("filed_hour", format_hour("ingest_hour"))
    )
    table = message_quality_table(spark, table_path)
    key_columns = ["ingest_hour", "kafka_topic", "kafka_partition"]
    return _start_upsert_stream(
        status_counts, table, key_columns, checkpoint, interval_seconds
    )


def start_sliding_precipitation(
    spark: SparkSession,
    silver_path: str,
    table_path: str,
    checkpoint: str,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    lateness: timedelta | None = None,
    alert_mm: float = HEAVY_PRECIPITATION_MM,
) -> StreamingQuery:
    """Sum precipitation per city in 3-hour windows sliding every 15 minutes. Flag heavy totals."""
    observations = filter_with_city_and_time(silver_table(spark, silver_path).stream())
    wet_df = observations.filter(is_positive("precipitation_mm"))
    total = F.sum("precipitation_mm")
    windows = (
        apply_watermark(wet_df, "observed_at", lateness)
        .groupBy("city", window("observed_at", "3 hours", "15 minutes"))
        .agg(
            round_for_comparison(total).alias("total_mm"),
            count("*").alias("wet_readings"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "filed_hour": format_hour("window.start"),
                "alert": col("total_mm") >= alert_mm,
            }
        )
    )
    table = precipitation_table(spark, table_path)
    return _start_upsert_stream(
        windows, table, ["city", "window_start"], checkpoint, interval_seconds
    )


def _start_upsert_stream(
    aggregated: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    checkpoint: str,
    interval_seconds: float | None,
) -> StreamingQuery:
    return start_stream(
        aggregated.select(*table.schema.names),
        lambda updates, _write_id: table.upsert(updates, key_columns),
        checkpoint,
        interval_seconds,
        output_mode="update",
    )
