"""Replay stored Bronze data through the Silver stream in its original arrival order.

Which rows are dropped as late depends on the micro-batch boundaries. A replay shows how a
watermark delay or a restart affects real traffic before it is tried in production.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barolake import schemas
from barolake.functions.times import HOUR, truncate_to_hour, time_bucket_index
from barolake.operators.events import (
    LATENESS_LIMIT,
    REQUIRED_FIELDS,
    parse_valid_events,
)
from barolake.sources.files import StoragePath
from barolake.sources.lake import Lake, bronze_table, silver_table
from barolake.sources.table import Table
from barolake.streaming.runner import AVAILABLE_NOW, start_stream
from barolake.streaming.silver import deduplicate, start_silver

RETAINED_EVENT_SCHEMA = schemas.schema_of(
    schemas.select_fields(schemas.SILVER, *REQUIRED_FIELDS), batch_hour=schemas.INSTANT
)


class _HourlyBatchFeeder:
    """Stages a copy of Bronze and moves it into the stream's input directory one hour at a time.

    Each hourly partition can contain many files.
    """

    def __init__(self, bronze: DataFrame, lake: Lake) -> None:
        self._held = StoragePath(bronze.sparkSession, f"{lake.root}/held")
        self._inbox = StoragePath(bronze.sparkSession, lake.bronze).make_folder()
        hour = time_bucket_index("ingested_at", HOUR).alias("hour")
        staged = bronze.select("raw_payload", "ingested_at", hour)
        staged.write.partitionBy("hour").parquet(str(self._held))
        self._hours = sorted(
            int(name.removeprefix("hour=")) for name in self._held.names()
        )

    def release_next(self) -> None:
        if self._hours:
            hour = self._hours.pop(0)
            partition_dir = self._held / f"hour={hour}"
            for file in partition_dir.names():
                (partition_dir / file).rename(self._inbox / f"hour{hour}-{file}")


def replay_by_hour(
    bronze: DataFrame, lake: Lake, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Replay into a new ``lake``, one batch per ingestion hour, and return the retained events."""
    spark = bronze.sparkSession
    feeder = _HourlyBatchFeeder(bronze, lake)
    retained_table = Table(spark, lake.report("survivors"), RETAINED_EVENT_SCHEMA)
    events = parse_valid_events(
        bronze_table(spark, lake.bronze).stream(), fields=()
    ).select(*REQUIRED_FIELDS, truncate_to_hour("ingested_at").alias("batch_hour"))

    def append_batch(batch: DataFrame, write_id: str) -> None:
        retained_table.append(batch, write_id)
        # The source does not list files during a batch, so the next batch sees the complete hour.
        feeder.release_next()

    feeder.release_next()
    deduplicated = deduplicate(events, lateness)
    query = start_stream(
        deduplicated, append_batch, lake.checkpoint("replay"), interval_seconds=0
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return retained_table.read()


def replay_with_restart(
    bronze: DataFrame, lake: Lake, restart_at: datetime
) -> DataFrame:
    """Run the Silver job on rows ingested before ``restart_at``, then restart it on the rest.

    Return the Silver rows of the new ``lake``, each tagged with the run that wrote it.
    """
    spark = bronze.sparkSession
    is_before_restart = col("ingested_at") < restart_at
    for run, run_filter in enumerate([is_before_restart, ~is_before_restart], start=1):
        bronze_table(spark, lake.bronze).append(bronze.filter(run_filter))
        start_silver(
            spark,
            lake.bronze,
            lake.silver.live,
            lake.checkpoint("silver"),
            AVAILABLE_NOW,
            stamps={"written_in_run": lit(run)},
        ).awaitTermination()
    schema = schemas.schema_of(schemas.SILVER, written_in_run=schemas.INT)
    return silver_table(spark, lake.silver.live, schema).read()
