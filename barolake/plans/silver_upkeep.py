"""Silver maintenance: late event recovery, deduplication and compaction."""

import dataclasses
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, input_file_name, lit

from barolake import schemas
from barolake.frames import materialize
from barolake.operators.events import get_first_arrivals
from barolake.operators.observations import LIVE, deduplicate_by_event_id
from barolake.sources.lake import (
    SilverFolders,
    bronze_table,
    silver_table,
    sourced_table,
)
from barolake.sources.table import ROWS_PER_FILE, Table

log = logging.getLogger(__name__)

# Compact date partitions that average fewer rows per file than this.
_SMALL_FILE_ROWS = 100_000


def merged_table(spark: SparkSession, path: str) -> Table:
    """Return the deduplicated Silver table, with each event's ``source`` and ``copies`` count."""
    return silver_table(
        spark, path, schemas.schema_of(schemas.SOURCED_SILVER, copies=schemas.LONG)
    )


def recovered_table(spark: SparkSession, path: str) -> Table:
    """Return the Silver table with a ``recovered`` flag, which is null except on recovered rows."""
    schema = schemas.schema_of(schemas.SOURCED_SILVER, recovered=schemas.FLAG)
    return silver_table(spark, path, schema)


def mark_recovered(events: DataFrame) -> DataFrame:
    """Flag live events written to Silver by a recovery job rather than the stream."""
    return events.withColumns({"source": lit(LIVE), "recovered": lit(True)})


def merge_paths(spark: SparkSession, silver: SilverFolders, merged_path: str) -> int:
    """Write one deduplicated Silver table. Return the number of rows skipped for a null id."""
    observations = silver.read(spark)
    has_id = col("event_id").isNotNull()
    merged_table(spark, merged_path).overwrite(
        deduplicate_by_event_id(observations.filter(has_id))
    )
    skipped_count = observations.filter(~has_id).count()
    log.info(
        "merged Silver into %s, leaving out %d rows without an id",
        merged_path,
        skipped_count,
    )
    return skipped_count


def recover_late_events(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> dict[str | None, int]:
    """Append valid Bronze events whose id is in no Silver partition. Return counts per date."""
    silver = recovered_table(spark, silver_path).finish_writes()
    existing_ids = silver.read().select("event_id").distinct()
    events = get_first_arrivals(bronze_table(spark, bronze_path).read())
    missing_events = materialize(events.join(existing_ids, "event_id", "left_anti"))
    silver.append(mark_recovered(missing_events))
    recovered_counts = _count_rows_per_date(missing_events)
    log.info("events recovered per date: %s", recovered_counts)
    return recovered_counts


def compact(
    spark: SparkSession,
    silver: SilverFolders,
    compacted_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact live and history Silver into one table, preserving every row and its source.

    The new files are committed only after the row count for each date has been validated.
    """
    table = dataclasses.replace(
        sourced_table(spark, compacted_path), rows_per_file=rows_per_file
    )
    source_df = silver.read(spark)
    table.overwrite(source_df, check=_build_row_count_check(source_df))


def compact_in_place(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the date partitions of one Silver folder that consist of small files.

    Row counts are validated as in ``compact``, and all stored columns are preserved. A stream
    reading the folder would reprocess the rewritten files as new data.
    """
    table = recovered_table(spark, path).finish_writes().with_stored_columns()
    table = dataclasses.replace(table, rows_per_file=rows_per_file)
    file_row_counts = (
        table.read().groupBy("observation_date", input_file_name()).count()
    )
    fragmented_partitions = table.partitions_of(
        file_row_counts.groupBy("observation_date")
        .agg(
            ((count("*") > 1) & (avg("count") < _SMALL_FILE_ROWS)).alias(
                "is_fragmented"
            )
        )
        .filter("is_fragmented")
    )
    source_df = table.read(fragmented_partitions)
    table.replace(source_df, check=_build_row_count_check(source_df))


def _build_row_count_check(source_df: DataFrame) -> Callable[[DataFrame], None]:
    def check_row_counts(written_df: DataFrame) -> None:
        before = _count_rows_per_date(source_df)
        after = _count_rows_per_date(written_df)
        if before != after:
            raise RuntimeError(
                f"rows per date have changed: {before.items() ^ after.items()}"
            )
        log.info("compacted %d rows on %d dates", sum(after.values()), len(after))

    return check_row_counts


def _count_rows_per_date(df: DataFrame) -> dict[str | None, int]:
    return dict(df.groupBy(col("observation_date").cast("string")).count().collect())
