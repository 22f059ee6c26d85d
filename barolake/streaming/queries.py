"""Queries that run each streaming job over all available input and return its output."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.operators.events import LATENESS_LIMIT, decode_messages
from barolake.sources.dataset import Dataset
from barolake.sources.lake import bronze_table, gold_table, silver_table
from barolake.sources.topics import FolderTopic
from barolake.streaming import (
    aggregates,
    alerts,
    bronze,
    ingest,
    replay,
    sessions,
    silver,
)
from barolake.streaming.runner import AVAILABLE_NOW, limit_state_partitions


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled responses and return the decoded messages."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("ingest")
    topic = FolderTopic(spark, lake.messages)
    ingest.start_ingest(
        spark,
        data.paths.locations,
        data.paths.current_responses,
        topic,
        lake.report("skipped_responses"),
        lake.checkpoint("ingest"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return decode_messages(topic.read())


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every message in the topic into a new Bronze table."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("bronze")
    bronze.start_bronze(
        spark, data.topic, lake.bronze, lake.checkpoint("bronze"), AVAILABLE_NOW
    ).awaitTermination()
    return bronze_table(spark, lake.bronze).read()


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new Silver table with one row per valid event in Bronze."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("silver")
    with limit_state_partitions(data.bronze):
        silver.start_silver(
            spark,
            data.paths.bronze,
            lake.silver.live,
            lake.checkpoint("silver"),
            AVAILABLE_NOW,
        ).awaitTermination()
    return silver_table(spark, lake.silver.live).read()


def watermark_late_data(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Replay Bronze in hourly batches and return the events not dropped by the watermark."""
    data = Dataset(spark, data_dir)
    with limit_state_partitions(data.bronze):
        return replay.replay_by_hour(data.bronze, data.new_lake("replay"), lateness)


def silver_restart(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = datetime(2026, 9, 4, 16, tzinfo=UTC),
) -> DataFrame:
    """Run the Silver stream with one restart and return each event with the run that wrote it."""
    data = Dataset(spark, data_dir)
    with limit_state_partitions(data.bronze):
        events = replay.replay_with_restart(
            data.bronze, data.new_lake("restart"), restart_at
        )
    return events.select(
        "event_id", "city", "observed_at", "observation_date", "written_in_run"
    )


def stream_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new Gold table incrementally from the stream of live Silver rows."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("hourly-gold")
    with limit_state_partitions(data.silver_live):
        aggregates.start_hourly_gold(
            spark,
            data.paths.silver.live,
            lake.gold,
            lake.checkpoint("gold"),
            AVAILABLE_NOW,
        ).awaitTermination()
    return gold_table(spark, lake.gold).read().select(*schemas.HOURLY.names)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest conditions, streamed directly from the topic."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("conditions")
    table = aggregates.conditions_table(spark, lake.report("conditions"))
    with limit_state_partitions(data.messages):
        aggregates.start_latest_conditions(
            spark, data.topic, table.path, lake.checkpoint("conditions"), AVAILABLE_NOW
        ).awaitTermination()
    return table.read().select(*aggregates.CONDITIONS_SCHEMA.names)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid messages per ingestion hour and Kafka partition."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("message-quality")
    table = aggregates.message_quality_table(spark, lake.report("message_quality"))
    with limit_state_partitions(data.bronze):
        aggregates.start_quality_monitor(
            spark,
            data.paths.bronze,
            table.path,
            lake.checkpoint("monitor"),
            AVAILABLE_NOW,
        ).awaitTermination()
    return table.read().select(*aggregates.MESSAGE_QUALITY_SCHEMA.names)


def stream_sliding_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding three-hour precipitation totals per city, with heavy totals flagged."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("precipitation")
    table = aggregates.precipitation_table(spark, lake.report("precipitation"))
    with limit_state_partitions(data.silver_live):
        aggregates.start_sliding_precipitation(
            spark,
            data.paths.silver.live,
            table.path,
            lake.checkpoint("windows"),
            AVAILABLE_NOW,
        ).awaitTermination()
    return table.read().select(*aggregates.PRECIPITATION_WINDOW_SCHEMA.names)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's sessions of continuous message delivery."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("sessions")
    table = sessions.sessions_table(spark, lake.report("sessions"))
    sessions.start_feed_sessions(
        spark, data.paths.bronze, table.path, lake.checkpoint("sessions"), AVAILABLE_NOW
    ).awaitTermination()
    return table.read().select(*sessions.SESSION_SCHEMA.names)


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live temperatures that break their city's record high or low in Gold."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake("alerts")
    table = alerts.alerts_table(spark, lake.report("alerts"))
    alerts.start_record_alerts(
        spark,
        data.paths.silver.live,
        data.gold,
        table.path,
        lake.checkpoint("alerts"),
        AVAILABLE_NOW,
    ).awaitTermination()
    return table.read().select(*alerts.ALERT_SCHEMA.names)
