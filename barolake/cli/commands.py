"""CLI commands. Each passes its parsed options to one library job."""

import os
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.catalog import QUERIES
from barolake.models import temperature
from barolake.operators.events import LATENESS_LIMIT
from barolake.plans import (
    backfill,
    bronze_upkeep,
    end_to_end,
    gold,
    quality,
    silver_upkeep,
)
from barolake.plans.locations import rebuild_history
from barolake.plans.removal import expire_old_rows, retire_cities
from barolake.plans.repair import replay_rejected
from barolake.sources.database import ServingDatabase
from barolake.sources.endpoints import Endpoint
from barolake.sources.lake import Lake, SilverFolders, gold_table
from barolake.sources.locations import load_locations
from barolake.sources.table import Table
from barolake.sources.topics import Topic, open_topic
from barolake.streaming import aggregates, alerts, bronze, ingest, sessions, silver
from barolake.streaming.runner import await_all

# Credentials are read from environment variables to keep them off the command line.
_DATABASE_ENV_VARS = {"user": "BAROLAKE_DB_USER", "password": "BAROLAKE_DB_PASSWORD"}

_STREAM_OPTIONS = ("checkpoint", "interval", "once")
_TOPIC_OPTIONS = ("broker", "topic", "kafka_option")
_SILVER_OPTIONS = ("silver", "history")
_PERIOD_OPTIONS = ("start_date", "end_date")
_SERVICE_OPTIONS = ("locations", "url", "tasks")
_FETCH_OPTIONS = (*_SERVICE_OPTIONS, "keep_going", "archive")

Run = Callable[[SparkSession, Namespace], None]


class UsageError(Exception):
    """Raised when a command cannot run with the given options."""


@dataclass(frozen=True)
class Command:
    """A CLI command's handler, accepted options and default overrides."""

    run: Run
    options: Sequence[str]
    needs_lake: bool
    defaults: Mapping[str, object]


COMMANDS: dict[str, Command] = {}


def _register_command(
    name: str, *options: str, needs_lake: bool = False, **defaults: object
) -> Callable[[Run], Run]:
    def register(handler: Run) -> Run:
        COMMANDS[name] = Command(handler, options, needs_lake, defaults)
        return handler

    return register


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.broker, args.topic, dict(args.kafka_option))


def _silver_folders(args: Namespace) -> SilverFolders:
    return SilverFolders(args.silver, args.history)


def _save_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=False)


@_register_command(
    "ingest",
    *_SERVICE_OPTIONS,
    "responses",
    "output",
    *_TOPIC_OPTIONS,
    *_STREAM_OPTIONS,
    interval=ingest.POLL_INTERVAL_SECONDS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Poll the current weather for every location and publish it as events."""
    queries = []
    if args.url:
        locations_df = load_locations(spark, args.locations)
        endpoint = Endpoint.live(args.url, tasks=args.tasks)
        checkpoint = f"{args.checkpoint}-polling"
        queries.append(
            ingest.start_polling(
                locations_df, endpoint, args.responses, checkpoint, args.interval
            )
        )
    else:
        _require_recorded_calls(spark, args.responses)
    if args.once:
        await_all(queries)
    topic = _open_topic_from_args(spark, args)
    publish_query = ingest.start_ingest(
        spark,
        args.locations,
        args.responses,
        topic,
        args.output,
        args.checkpoint,
        args.interval,
    )
    await_all([*queries, publish_query])


@_register_command("bronze", *_TOPIC_OPTIONS, "bronze", *_STREAM_OPTIONS)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest every message from the topic into Bronze."""
    bronze.start_bronze(
        spark,
        _open_topic_from_args(spark, args),
        args.bronze,
        args.checkpoint,
        args.interval,
    ).awaitTermination()


@_register_command(
    "silver",
    "bronze",
    "silver",
    *_STREAM_OPTIONS,
    "lateness",
    "forget_ids",
    lateness=LATENESS_LIMIT,
)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Parse, validate and deduplicate new Bronze files into Silver."""
    silver.start_silver(
        spark,
        args.bronze,
        args.silver,
        args.checkpoint,
        args.interval,
        args.lateness,
        args.forget_ids,
    ).awaitTermination()


@_register_command("backfill", *_PERIOD_OPTIONS, *_FETCH_OPTIONS, "history", "output")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range from the archive into Silver, overwriting earlier loads of it."""
    _download(spark, args)
    period = args.start_date, args.end_date
    backfill.run_backfill(
        spark, args.locations, args.archive, args.history, args.output, *period
    )


@_register_command(
    "backfill-to-gold",
    *_PERIOD_OPTIONS,
    *_FETCH_OPTIONS,
    *_SILVER_OPTIONS,
    "gold",
    "output",
)
def _backfill_to_gold(spark: SparkSession, args: Namespace) -> None:
    """Backfill Silver and recompute only the affected city-days in Gold."""
    _download(spark, args)
    period = args.start_date, args.end_date
    end_to_end.run_backfill_to_gold(
        spark,
        args.locations,
        args.archive,
        _silver_folders(args),
        args.gold,
        args.output,
        *period,
    )


def _download(spark: SparkSession, args: Namespace) -> None:
    if args.url:
        endpoint = Endpoint.archive(args.url, tasks=args.tasks)
        period = args.start_date, args.end_date
        backfill.download_history(
            spark, args.locations, endpoint, args.archive, *period, not args.keep_going
        )
    else:
        _require_recorded_calls(spark, args.archive)


def _require_recorded_calls(spark: SparkSession, path: str) -> None:
    if Table(spark, path, schemas.CALL_OUTCOME).read().isEmpty():
        raise UsageError(f"there is no recorded call in {path}, so --url is needed")


@_register_command("quality", *_SILVER_OPTIONS)
def _quality(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on Silver, failing on the first violated rule."""
    quality.run_quality(spark, _silver_folders(args))


@_register_command("gold", *_SILVER_OPTIONS, "gold", *_PERIOD_OPTIONS)
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Aggregate Silver by city and hour and upsert into Gold, in full or for a date range."""
    gold.run_gold(
        spark, _silver_folders(args), args.gold, args.start_date, args.end_date
    )


@_register_command("gold-incremental", *_SILVER_OPTIONS, "gold", "overlap")
def _gold_incremental(spark: SparkSession, args: Namespace) -> None:
    """Recompute only the city-hours with new data since the last Gold load."""
    gold.refresh_due_hours(spark, _silver_folders(args), args.gold, args.overlap)


@_register_command("gold-validated", *_SILVER_OPTIONS, "gold", "output")
def _gold_validated(spark: SparkSession, args: Namespace) -> None:
    """Load Gold from valid, deduplicated Silver rows and quarantine the rest."""
    gold.run_validated_gold(spark, _silver_folders(args), args.gold, args.output)


@_register_command("publish", *_SILVER_OPTIONS, "database", "tasks", *_PERIOD_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Aggregate Silver into the SQL serving table in a single transaction.

    User and password are read from BAROLAKE_DB_USER and BAROLAKE_DB_PASSWORD.
    """
    properties = {
        name: os.environ[env_var]
        for name, env_var in _DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    database = ServingDatabase(spark, args.database, properties, connections=args.tasks)
    gold.publish_gold(
        spark, _silver_folders(args), database, args.start_date, args.end_date
    )


@_register_command("live", "locations", "responses", needs_lake=True)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Process pending recorded responses through all layers into Gold."""
    end_to_end.run_live_path(spark, args.locations, args.responses, Lake(args.lake))


@_register_command("rebuild", "locations", "bronze", "archive", "new_lake")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Gold in a new lake using only Bronze and the archive responses."""
    end_to_end.rebuild_lake(
        spark, args.locations, args.bronze, args.archive, Lake(args.new_lake)
    )


@_register_command("catch-up", *_TOPIC_OPTIONS, "bronze")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest messages missing from Bronze without using a checkpoint."""
    bronze_upkeep.catch_up(spark, _open_topic_from_args(spark, args), args.bronze)


@_register_command("quarantine", "bronze", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine Bronze rows that fail Silver validation, with their rejection reasons."""
    bronze_upkeep.quarantine_invalid(spark, args.bronze, args.output)


@_register_command("recover-late", "bronze", "silver")
def _recover_late(spark: SparkSession, args: Namespace) -> None:
    """Recover Bronze events missing from Silver, such as those dropped as late."""
    silver_upkeep.recover_late_events(spark, args.bronze, args.silver)


@_register_command("repair", "bronze", "silver", "save_to")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Replay rejected messages into Silver if their missing ID or city can be reliably derived."""
    _save_or_show(replay_rejected(spark, args.bronze, args.silver), args)


@_register_command(
    "expire",
    "bronze",
    *_SILVER_OPTIONS,
    "gold",
    "landed_before",
    "observed_before",
    "save_to",
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired Bronze and Silver rows, except those not yet loaded into the next layer."""
    cutoffs = args.landed_before, args.observed_before
    _save_or_show(
        expire_old_rows(spark, args.bronze, _silver_folders(args), args.gold, *cutoffs),
        args,
    )


@_register_command(
    "retire", "locations", "bronze", *_SILVER_OPTIONS, "gold", "output", "save_to"
)
def _archive_unlisted_cities(spark: SparkSession, args: Namespace) -> None:
    """Move all rows for cities no longer in the location list to an archive."""
    layers = args.bronze, _silver_folders(args), args.gold
    _save_or_show(retire_cities(spark, args.locations, *layers, args.output), args)


@_register_command("location-history", *_SILVER_OPTIONS, "output")
def _location_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history of each city's labels and coordinates from Silver."""
    rebuild_history(spark, _silver_folders(args), args.output)


@_register_command("merge", *_SILVER_OPTIONS, "output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge streamed and backfilled observations into one deduplicated table."""
    silver_upkeep.merge_paths(spark, _silver_folders(args), args.output)


@_register_command("compact", *_SILVER_OPTIONS, "output", "rows_per_file")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all of Silver into one table with few files per date partition."""
    silver_upkeep.compact(spark, _silver_folders(args), args.output, args.rows_per_file)


@_register_command("compact-in-place", "silver", "rows_per_file")
def _compact_in_place(spark: SparkSession, args: Namespace) -> None:
    """Compact date partitions with small files in a Silver directory that no stream uses."""
    silver_upkeep.compact_in_place(spark, args.silver, args.rows_per_file)


@_register_command("watch-gold", "silver", "gold", *_STREAM_OPTIONS, "lateness")
def _watch_gold(spark: SparkSession, args: Namespace) -> None:
    """Continuously update Gold from the stream of live observations."""
    aggregates.start_hourly_gold(
        spark, args.silver, args.gold, args.checkpoint, args.interval, args.lateness
    ).awaitTermination()


@_register_command(
    "watch-conditions", *_TOPIC_OPTIONS, "output", *_STREAM_OPTIONS, "buckets"
)
def _watch_conditions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each city's latest conditions from the topic."""
    aggregates.start_latest_conditions(
        spark,
        _open_topic_from_args(spark, args),
        args.output,
        args.checkpoint,
        args.interval,
        args.buckets,
    ).awaitTermination()


@_register_command("watch-quality", "bronze", "output", *_STREAM_OPTIONS, "lateness")
def _watch_quality(spark: SparkSession, args: Namespace) -> None:
    """Maintain counts of invalid messages per hour and broker partition."""
    aggregates.start_quality_monitor(
        spark, args.bronze, args.output, args.checkpoint, args.interval, args.lateness
    ).awaitTermination()


@_register_command(
    "watch-precipitation", "silver", "output", *_STREAM_OPTIONS, "lateness", "alert_mm"
)
def _watch_precipitation(spark: SparkSession, args: Namespace) -> None:
    """Maintain sliding three-hour precipitation totals and flag heavy precipitation."""
    thresholds = args.lateness, args.alert_mm
    aggregates.start_sliding_precipitation(
        spark, args.silver, args.output, args.checkpoint, args.interval, *thresholds
    ).awaitTermination()


@_register_command("watch-sessions", "bronze", "output", *_STREAM_OPTIONS, "silence")
def _watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each feed's sessions (periods of uninterrupted delivery)."""
    sessions.start_feed_sessions(
        spark, args.bronze, args.output, args.checkpoint, args.interval, args.silence
    ).awaitTermination()


@_register_command("watch-records", "silver", "gold", "output", *_STREAM_OPTIONS)
def _watch_records(spark: SparkSession, args: Namespace) -> None:
    """Append an alert whenever a live temperature breaks its city's record in Gold."""
    baseline_df = gold_table(spark, args.gold).read()
    alerts.start_record_alerts(
        spark, args.silver, baseline_df, args.output, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command("train-forecast", "gold", "cutoff", "model")
def _train_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train and save the three-hour temperature forecast model, and report its error."""
    temperature.train(gold_table(spark, args.gold).read(), args.cutoff, args.model)


@_register_command("forecast", "gold", "model", "save_to")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each city's next three hours with a saved model."""
    model = LinearRegressionModel.load(args.model)
    _save_or_show(
        temperature.forecast_next_hours(gold_table(spark, args.gold).read(), model),
        args,
    )


@_register_command("query", "name", "save_to", needs_lake=True)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model, or dry-run a job on a copy. The lake is not modified."""
    _save_or_show(QUERIES[args.name](spark, args.lake), args)
