"""Read-only access to the tables of a lake or lake snapshot.

The ``queries`` modules read from this folder and never modify it. Jobs that update a table
work on a copy in a new workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from barolake import schemas
from barolake.session import configure, new_workspace_path
from barolake.sources.files import StoragePath
from barolake.sources.lake import Lake, bronze_table, gold_table, silver_table
from barolake.sources.table import Table
from barolake.sources.topics import FolderTopic


class Dataset:
    """Reads the tables under ``folder`` with explicit schemas. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not StoragePath(spark, folder).exists():
            raise FileNotFoundError(f"there is no lake at {folder}")
        self.spark = configure(spark)
        self.paths = Lake(folder.rstrip("/"))

    def new_lake(self, label: str) -> Lake:
        """Return a new, empty lake under the shared folder."""
        return Lake(new_workspace_path(self.spark, label))

    @property
    def locations(self) -> DataFrame:
        return Table(self.spark, self.paths.locations, schemas.LOCATION).read()

    @property
    def current_responses(self) -> DataFrame:
        return Table(
            self.spark, self.paths.current_responses, schemas.CURRENT_RESPONSE
        ).read()

    @property
    def archive_responses(self) -> DataFrame:
        return Table(
            self.spark, self.paths.archive_responses, schemas.ARCHIVE_RESPONSE
        ).read()

    @property
    def messages(self) -> DataFrame:
        """Broker messages from all topics."""
        return Table(self.spark, self.paths.messages, schemas.MESSAGE).read()

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.paths.messages)

    @property
    def bronze(self) -> DataFrame:
        return bronze_table(self.spark, self.paths.bronze).read()

    @property
    def silver(self) -> DataFrame:
        """The union of live and history Silver rows, with a ``source`` column."""
        return self.paths.silver.read(self.spark)

    @property
    def silver_live(self) -> DataFrame:
        return silver_table(self.spark, self.paths.silver.live).read()

    @property
    def silver_history(self) -> DataFrame:
        return silver_table(self.spark, self.paths.silver.history).read()

    @property
    def gold(self) -> DataFrame:
        return (
            gold_table(self.spark, self.paths.gold).read().select(*schemas.GOLD.names)
        )
