"""Pipelines that span multiple layers. Each is safe to rerun after interruption at any stage."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.operators.events import get_first_arrivals
from barolake.plans.backfill import run_backfill
from barolake.plans.gold import GoldLoad, refresh_city_days, run_gold
from barolake.plans.quality import QualityError, run_quality
from barolake.sources.lake import (
    Lake,
    SilverFolders,
    bronze_table,
    gold_table,
    silver_table,
)
from barolake.sources.topics import FolderTopic
from barolake.streaming.bronze import start_bronze
from barolake.streaming.ingest import start_ingest
from barolake.streaming.runner import AVAILABLE_NOW
from barolake.streaming.silver import start_lossless_silver

log = logging.getLogger(__name__)


def run_live_path(
    spark: SparkSession, locations_path: str, responses_path: str, lake: Lake
) -> GoldLoad:
    """Process pending responses through the topic, Bronze and Silver into Gold.

    Each stream has its own checkpoint, so subsequent runs process only new responses.
    """
    topic = FolderTopic(spark, lake.messages)
    start_ingest(
        spark,
        locations_path,
        responses_path,
        topic,
        lake.report("skipped_responses"),
        lake.checkpoint("ingest"),
        AVAILABLE_NOW,
    ).awaitTermination()
    start_bronze(
        spark, topic, lake.bronze, lake.checkpoint("bronze"), AVAILABLE_NOW
    ).awaitTermination()
    start_lossless_silver(
        spark,
        lake.bronze,
        lake.silver.live,
        lake.checkpoint("lossless_silver"),
        AVAILABLE_NOW,
    ).awaitTermination()
    try:
        run_quality(spark, lake.silver)
    except QualityError as error:
        log.warning("%s; loading Gold all the same", error)
    return run_gold(spark, lake.silver, lake.gold)


def run_backfill_to_gold(
    spark: SparkSession,
    locations_path: str,
    responses_path: str,
    silver: SilverFolders,
    gold_path: str,
    report_path: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Backfill Silver, refresh only the replaced city-days in Gold, and return the keys written.

    The city-days are derived from the responses rather than from detected changes, so a rerun
    refreshes them even if the backfill had already completed.
    """
    backfill_result = run_backfill(
        spark, locations_path, responses_path, silver.history, report_path, start, end
    )
    return refresh_city_days(spark, silver, gold_path, backfill_result.city_days)


def rebuild_lake(
    spark: SparkSession,
    locations_path: str,
    bronze_path: str,
    responses_path: str,
    lake: Lake,
) -> GoldLoad:
    """Rebuild Silver and Gold in a new ``lake`` using only Bronze and the archive responses."""
    events = get_first_arrivals(bronze_table(spark, bronze_path).read())
    silver_table(spark, lake.silver.live).overwrite(events)
    report_path = lake.report("backfill")
    run_backfill(
        spark, locations_path, responses_path, lake.silver.history, report_path
    )
    gold_load = run_gold(spark, lake.silver, lake.gold)

    silver_count = lake.silver.read(spark).count()
    (gold_observation_count,) = (
        gold_table(spark, lake.gold)
        .read()
        .agg(F.sum("records_count"))
        .fillna(0)
        .first()
    )
    if gold_observation_count != silver_count:
        raise RuntimeError(
            f"Gold counts {gold_observation_count} observations, but Silver holds {silver_count}"
        )
    log.info(
        "rebuilt %s: %d observations in %d city hours",
        lake.root,
        silver_count,
        gold_load.rows_upserted,
    )
    return gold_load
