"""Idempotent backfill of historical archive data into Silver."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from barolake import schemas
from barolake.frames import materialize
from barolake.functions.times import validate_period, is_date_in_period
from barolake.operators import archive
from barolake.operators.joins import lookup_join
from barolake.operators.observations import HISTORY
from barolake.sources.endpoints import Endpoint, fetch_archive
from barolake.sources.lake import sourced_table
from barolake.sources.locations import load_locations
from barolake.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The ``city_days`` a backfill replaced, with its manifest and skipped-response report."""

    city_days: DataFrame
    manifest: DataFrame
    skipped: DataFrame


def download_history(
    spark: SparkSession,
    locations_path: str,
    endpoint: Endpoint,
    responses_path: str,
    start: date,
    end: date,
    stop_on_error: bool = True,
) -> None:
    """Fetch and store archive responses for all locations. Nothing is written if the job aborts."""
    locations = load_locations(spark, locations_path)
    responses = fetch_archive(locations, endpoint, start, end, stop_on_error)
    Table(spark, responses_path, schemas.ARCHIVE_RESPONSE).append(responses)


def run_backfill(
    spark: SparkSession,
    locations_path: str,
    responses_path: str,
    history_path: str,
    report_path: str,
    start: date | None = None,
    end: date | None = None,
) -> BackfillResult:
    """Overwrite each city-day from ``start`` to ``end`` that has rows in the archive responses.

    The latest response replaces the whole day, even if it has fewer rows. Other cities and days
    are preserved, as are streamed rows in a compacted folder. Each run appends its ``manifest``
    and ``skipped`` reports under ``report_path``.
    """
    validate_period(start, end)
    locations = load_locations(spark, locations_path)
    responses = _read_responses_for_period(spark, responses_path, start, end)
    response_days = materialize(
        archive.count_hours_per_response_day(responses, locations)
    )
    latest_days = materialize(
        archive.get_latest_response_days(response_days, start, end)
    )

    history = sourced_table(spark, history_path)
    source_tag = {"source": lit(HISTORY)}
    replaced_keys = latest_days.select(*archive.CITY_DAY_KEY).withColumns(source_tag)
    existing_rows = (
        history.finish_writes()
        .read(history.partitions_of(latest_days))
        .fillna({"source": HISTORY})
    )
    unchanged_rows = lookup_join(
        existing_rows, replaced_keys, replaced_keys.columns, "left_anti"
    )
    new_rows = archive.build_history_rows(
        responses, locations, latest_days
    ).withColumns(source_tag)
    history.replace(unchanged_rows.unionByName(new_rows))

    result = BackfillResult(
        city_days=latest_days.select(*archive.CITY_DAY_KEY),
        manifest=archive.manifest(latest_days),
        skipped=archive.get_skipped_responses(response_days),
    )
    run_at = lit(datetime.now(UTC))
    for name, report in (("manifest", result.manifest), ("skipped", result.skipped)):
        report.withColumn("run_at", run_at).write.mode("append").parquet(
            f"{report_path}/{name}"
        )
    totals = latest_days.agg(zeroifnull(F.sum("hours")), count("*")).first()
    log.info(
        "wrote %d rows for %d city days; the reports are in %s", *totals, report_path
    )
    return result


def _read_responses_for_period(
    spark: SparkSession, path: str, start: date | None, end: date | None
) -> DataFrame:
    """Read only responses whose requested dates overlap the period, to avoid parsing the rest."""
    responses = Table(spark, path, schemas.ARCHIVE_RESPONSE).read()
    return responses.filter(
        is_date_in_period(col("end_date"), start, None)
        & is_date_in_period(col("start_date"), None, end)
    )
