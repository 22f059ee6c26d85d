"""Audits of message delivery to Bronze: completeness, latency and partition skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    expr,
    getbit,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    struct,
    transform,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from barolake.frames import create_null_row_df, materialize
from barolake.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    truncate_to_hour,
    to_micros,
    micros_between,
    count_whole_intervals,
)
from barolake.operators.events import LATENESS_LIMIT, parse_events, parse_valid_events
from barolake.operators.joins import lookup_join
from barolake.operators.sequences import compute_preceding_max
from barolake.sources.topics import UNNUMBERED_PARTITION

_PARTITION_COLUMNS = ["kafka_topic", "kafka_partition"]
# The quantile sketch's rank error is at most the number of rows divided by this.
_LATENCY_ACCURACY = 10_000
# 2 ** 14 buckets give the HyperLogLog sketch a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def audit_offsets(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Count Bronze's duplicate, missing and pending offsets per Kafka partition.

    A partition is too large to sort in one task, so offsets are packed into 64-bit bitmaps before
    the shuffle and the metrics are derived from bit counts. Messages without broker-assigned
    offsets are not numbered consecutively, so their ``missing_offsets`` and ``gaps`` are null.
    """
    bitmaps = materialize(_build_offset_bitmaps(bronze, messages))
    ingested_mask = col("landed")
    base_offset = col("word") * 64
    offset = col("offset")
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    partition_stats = (
        bitmaps.groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("rows").alias("landed_rows"),
            F.sum(bit_count(ingested_mask)).alias("offsets"),
            F.sum(bit_count(_bitwise_and_not(ingested_mask, col("follows")))).alias(
                "runs"
            ),
        )
        .withColumns(
            {
                "repeated_rows": col("landed_rows") - col("offsets"),
                "missing_offsets": last_offset - first_offset + 1 - col("offsets"),
                "gaps": greatest(col("runs") - 1, lit(0)),
            }
        )
        .drop("offsets", "runs")
    )
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("unlanded", bit) == 1
    )
    uningested_offsets = (
        bitmaps.withColumn("unlanded", _bitwise_and_not(col("held"), ingested_mask))
        .filter(col("unlanded") != 0)
        .select(
            *_PARTITION_COLUMNS,
            explode(transform(set_bits, lambda bit: base_offset + bit)).alias("offset"),
        )
    )
    backlog = (
        lookup_join(uningested_offsets, partition_stats, _PARTITION_COLUMNS)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count_if(last_offset.isNull() | (offset > last_offset)).alias("pending"),
            count_if(offset.between(first_offset, last_offset)).alias("recoverable"),
        )
    )
    audit = partition_stats.join(backlog, _PARTITION_COLUMNS, "left")
    has_broker_offsets = col("kafka_partition") != UNNUMBERED_PARTITION
    return audit.fillna(0, ["missing_offsets", "pending", "recoverable"]).withColumns(
        {
            name: when(has_broker_offsets, col(name))
            for name in ("missing_offsets", "gaps")
        }
    )


def _build_offset_bitmaps(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Build three bitmaps for each block of 64 offsets in a partition.

    ``landed`` marks offsets in Bronze, ``held`` marks offsets retained in the topic, and
    ``follows`` marks offsets that come immediately after one in Bronze.
    """

    def tag_offset(kind: str, offset: Column) -> Column:
        return struct(lit(kind).alias("kind"), offset.alias("offset"))

    kafka_offset = col("kafka_offset")
    bronze_tags = array(
        tag_offset("landed", kafka_offset),
        tag_offset("follows", try_add(kafka_offset, lit(1))),
    )
    tagged_offsets = bronze.select(*_PARTITION_COLUMNS, inline(bronze_tags)).union(
        messages.select("msg_topic", "msg_partition", lit("held"), "msg_offset")
    )
    offset_bit = expr("shiftleft(1L, int(pmod(offset, 64)))")
    masks = [
        bit_or(when(col("kind") == kind, offset_bit).otherwise(0)).alias(kind)
        for kind in ("landed", "follows", "held")
    ]
    ingested_offset = when(col("kind") == "landed", col("offset"))
    return tagged_offsets.groupBy(
        *_PARTITION_COLUMNS, shiftright("offset", 6).alias("word")
    ).agg(
        *masks,
        count(ingested_offset).alias("rows"),
        F.min(ingested_offset).alias("first_offset"),
        F.max(ingested_offset).alias("last_offset"),
    )


def _bitwise_and_not(mask: Column, other: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(other))


def compute_message_lateness(bronze: DataFrame) -> DataFrame:
    """Compute each valid message's ``lateness`` in microseconds.

    Lateness is measured against the maximum event time of previously ingested messages.
    """
    arrivals = materialize(
        parse_valid_events(bronze, fields=()).select(
            "city", "event_id", "observed_at", "ingested_at"
        )
    )
    max_event_times = materialize(
        compute_preceding_max(arrivals, "ingested_at", "observed_at", HOUR)
    )
    lateness = greatest(micros_between("observed_at", "greatest"), lit(0))
    joined = lookup_join(arrivals, max_event_times, ["ingested_at"])
    return joined.select("city", "event_id", lateness.alias("lateness"))


def summarize_late_arrivals(
    bronze: DataFrame, limit: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Summarize lateness per city, counting an event as at risk if all its messages are late."""
    return (
        compute_message_lateness(bronze)
        .groupBy("city", "event_id")
        .agg(
            count("*").alias("copies"),
            count_if(col("lateness") >= to_micros(limit)).alias("late"),
            F.max("lateness").alias("lateness"),
        )
        .groupBy("city")
        .agg(
            F.sum("copies").alias("messages"),
            F.sum("late").alias("late_messages"),
            count_if(col("late") == col("copies")).alias("events_at_risk"),
            count_whole_intervals(F.max("lateness"), SECOND).alias(
                "max_lateness_seconds"
            ),
        )
    )


def evaluate_lateness_limits(
    bronze: DataFrame, limits_minutes: Sequence[int] = (5, 15, 30, 60, 180, 720, 1440)
) -> DataFrame:
    """For each candidate lateness limit, count the events whose messages would all be late."""
    events = (
        compute_message_lateness(bronze)
        .groupBy("event_id")
        .agg(F.min("lateness").alias("lateness"))
    )
    limit_stats = [
        struct(
            lit(minutes).alias("limit_minutes"),
            count("*").alias("events"),
            count_if(col("lateness") >= to_micros(minutes * MINUTE)).alias(
                "events_at_risk"
            ),
        )
        for minutes in limits_minutes
    ]
    return events.agg(array(*limit_stats).alias("options")).select(inline("options"))


def ingest_latency_percentiles(bronze: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of collection-to-Bronze latency using mergeable sketches."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latency = count_whole_intervals(
        micros_between("collected_at", "ingested_at"), MILLISECOND
    )
    estimates = percentile_approx(
        "latency", list(percentiles.values()), _LATENCY_ACCURACY
    )
    return (
        parse_events(bronze, ["collected_at"])
        .filter(col("collected_at").isNotNull())
        .withColumn("latency", latency)
        .groupBy(truncate_to_hour("ingested_at").alias("ingest_hour"))
        .agg(
            count("*").alias("messages"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
            F.max("latency").alias("max_ms"),
        )
    )


def distinct_events_estimate(bronze: DataFrame) -> DataFrame:
    """Estimate distinct event and city counts per ingestion hour, per day and overall.

    Bronze is scanned once to build hourly HyperLogLog sketches, which are merged for the daily and
    overall rollups.
    """
    sketch_columns = {"distinct_events": "event_id", "distinct_cities": "city"}
    # Hash the values first because the sketch ignores empty strings.
    hourly_sketches = (
        parse_valid_events(bronze, fields=())
        .groupBy(truncate_to_hour("ingested_at").alias("hour"))
        .agg(
            count("*").alias("messages"),
            *[
                hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
    )
    period_starts = {
        "hour": col("hour"),
        "day": date_trunc("day", "hour"),
        "all": lit(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("timestamp").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # Add an all-null row so that the overall total is returned even when Bronze is empty.
    return (
        hourly_sketches.union(
            create_null_row_df(bronze.sparkSession, hourly_sketches.schema)
        )
        .select("*", inline(array(*periods)))
        .filter(col("hour").isNotNull() | (col("grain") == "all"))
        .groupBy("grain", "period_start")
        .agg(
            zeroifnull(F.sum("messages")).alias("messages"),
            *[
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in sketch_columns
            ],
        )
    )


def find_hot_keys(bronze: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find keys with at least ``min_percent`` of a Kafka partition's keyed messages.

    The counts are exact.
    """
    key_counts = (
        bronze.filter(col("event_key").isNotNull())
        .groupBy(*_PARTITION_COLUMNS, "event_key")
        .agg(count("*").alias("estimated_messages"))
    )
    message_count = col("estimated_messages")
    totals = key_counts.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum(message_count).alias("partition_messages")
    )
    is_hot_key = 100 * message_count >= min_percent * col("partition_messages")
    return lookup_join(key_counts, totals, _PARTITION_COLUMNS).filter(is_hot_key)
