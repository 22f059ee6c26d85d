"""Table definitions for the lake's Bronze, Silver and Gold layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from barolake import schemas
from barolake.frames import create_empty_df
from barolake.functions.times import format_hour
from barolake.operators.observations import union_live_and_history
from barolake.sources.files import StoragePath
from barolake.sources.table import Table, detect_partition_column


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only, unpartitioned table of raw messages."""
    return Table(spark, path, schemas.BRONZE)


def silver_table(
    spark: SparkSession, path: str, schema: StructType = schemas.SILVER
) -> Table:
    """Return the observations table, partitioned by date.

    The schema can also read timezone-naive timestamps and integer weather codes.
    """
    return Table(
        spark, path, schema, "observation_date", sort_by=("city", "observed_at")
    )


def sourced_table(spark: SparkSession, path: str) -> Table:
    """Return Silver with its stored ``source`` column, which is null in other writers' files."""
    return silver_table(spark, path, schemas.SOURCED_SILVER)


def gold_table(spark: SparkSession, path: str, new_by_hour: bool = False) -> Table:
    """Return the hourly aggregates table, partitioned by date so loads rewrite only affected dates.

    Streaming jobs set ``new_by_hour`` to partition a new table by hour instead. An existing table
    keeps its partitioning.
    """
    existing_column = detect_partition_column(spark, path)
    by_hour = existing_column == "filed_hour" if existing_column else new_by_hour
    partition_column, dtype = (
        ("filed_hour", schemas.TEXT) if by_hour else ("observation_date", schemas.DATE)
    )
    schema = schemas.schema_of(schemas.GOLD, **{partition_column: dtype})
    return Table(spark, path, schema, partition_column, sort_by=schemas.GOLD_KEY)


def with_gold_date(hours: DataFrame) -> DataFrame:
    """Add the UTC date and hour columns, one of which is the Gold partition column."""
    return hours.withColumns(
        {
            "observation_date": to_date("hour_start"),
            "filed_hour": format_hour("hour_start"),
        }
    )


@dataclass(frozen=True)
class SilverFolders:
    """Paths of the Silver streaming and backfill folders. Either folder may be missing."""

    live: str
    history: str

    def is_one_folder(self, spark: SparkSession) -> bool:
        live, history = (
            StoragePath(spark, path).qualified() for path in (self.live, self.history)
        )
        return live == history

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all Silver rows with a ``source`` column. Identical paths are read only once."""
        live_df = sourced_table(spark, self.live).read()
        if self.is_one_folder(spark):
            return union_live_and_history(
                live_df, create_empty_df(spark, live_df.schema)
            )
        return union_live_and_history(
            live_df, sourced_table(spark, self.history).read()
        )


@dataclass(frozen=True)
class Lake:
    """The standard layout under one root folder. A table is a Parquet folder or a single file."""

    root: str

    @property
    def locations(self) -> str:
        return f"{self.root}/locations.parquet"

    @property
    def current_responses(self) -> str:
        return f"{self.root}/current_responses.parquet"

    @property
    def archive_responses(self) -> str:
        return f"{self.root}/archive_responses.parquet"

    @property
    def messages(self) -> str:
        return f"{self.root}/topic_messages.parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_messages.parquet"

    @property
    def silver(self) -> SilverFolders:
        return SilverFolders(
            f"{self.root}/silver_live.parquet", f"{self.root}/silver_history.parquet"
        )

    @property
    def gold(self) -> str:
        return f"{self.root}/gold_hours.parquet"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"
