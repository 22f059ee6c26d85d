"""Plain Parquet tables with crash-safe writes.

Spark's built-in overwrite deletes a partition before the new one is in place, and its append
duplicates rows when a stream replays a batch. Writes are therefore staged under the table's hidden
``_writes`` folder, committed by a single rename, and only then moved into the table. If a job is
interrupted during that move, ``read`` still returns all existing rows and the next write completes
the move. A table supports only one writer at a time.

Replaced files are moved to ``_writes/replaced``. Those written by the current process are deleted
after ``versions_kept`` further writes; all others are retained. In an unpartitioned table, each
file is treated as a partition.
"""

import dataclasses
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from barolake.frames import cached, create_empty_df
from barolake.sources.files import StoragePath
from barolake.sources.own_files import own_files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 5_000_000
_APPEND, _REPLACE = "append", "replace"

# Receives the staged rows as read back from storage, and raises to abort the write.
Validator = Callable[[DataFrame], None]


def detect_partition_column(spark: SparkSession, path: str) -> str | None:
    """Return the folder's partition column, or None if it has no partitions yet."""
    folder = StoragePath(spark, path)
    patterns = ("*=*", "_writes/ready/*/*=*") if folder.is_folder() else ()
    first_match = next(
        (name for pattern in patterns for name in folder.matches(pattern)), None
    )
    return first_match and first_match.rpartition("/")[2].partition("=")[0]


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet folder with an explicit schema, at most one partition column and a sort order."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    rows_per_file: int = ROWS_PER_FILE
    versions_kept: int = 1

    def with_stored_columns(self) -> Self:
        """Extend the schema with columns found only in the files, so that rewrites preserve them.

        If schema merging fails because of conflicting types, fall back to a single file's schema.
        """
        for merge_schema in (True, False):
            with suppress(AnalysisException, Py4JJavaError):
                file_schema = self.spark.read.parquet(
                    self._as_pattern(), mergeSchema=merge_schema
                ).schema
                extra_fields = [
                    field
                    for field in file_schema
                    if field.name not in self.schema.names
                ]
                return dataclasses.replace(
                    self, schema=StructType(self.schema.fields + extra_fields)
                )
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given ``partitions``. A missing table reads as empty."""
        write_name = self._unfinished_write()
        if not write_name or write_name.startswith(_APPEND):
            return self._scan(partitions)
        pending = self._at(f"_writes/ready/{write_name}")
        current_partitions = (
            set(self.partitions() if partitions is None else partitions)
            - pending.partitions()
        )
        return self._scan(current_partitions).union(pending._scan(partitions))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads existing files, then new files as they arrive."""
        reader = self.spark.readStream.schema(self.schema)
        if self._root().is_folder():
            reader = reader.option("basePath", self.path)
        return reader.parquet(self._as_pattern())

    def partitions(self) -> set[str]:
        """Return the existing partition names, such as ``observation_date=2026-09-01``."""
        return set(self._root().names())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that ``df`` would be written to."""
        values = df.select(col(self.partition_by).cast("string")).distinct().collect()
        return {f"{self.partition_by}={value or NULL_PARTITION}" for (value,) in values}

    def append(self, df: DataFrame, write_id: str | None = None) -> bool:
        """Append rows. Skip the write and return False if ``write_id`` was already committed."""
        if self._has_made(_APPEND, write_id):
            return False
        self._publish(self._draft(df), _APPEND, write_id)
        return True

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. The key must determine the partition."""
        with cached(df):
            existing_df = self.finish_writes().read(self.partitions_of(df))
            self.append(df.join(existing_df, list(key_columns), "left_anti"))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        write_id: str | None = None,
        check: Validator | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""
        if self._has_made(_REPLACE, write_id):
            return
        staging = self._draft(df)
        if check:
            check(staging.read())
        self._publish(staging, _REPLACE, write_id, emptied=partitions)

    def overwrite(self, df: DataFrame, check: Validator | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, self.finish_writes().partitions(), check=check)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> int:
        """Upsert rows by key, replacing matched rows in full, and return the input row count.

        The key must determine the partition; only affected partitions are rewritten. Null or
        duplicate keys raise ``ValueError``.
        """
        staging = self._draft(df)
        incoming_df = staging.read()
        row_count, key_count = incoming_df.agg(
            count("*"), count_distinct(*key_columns)
        ).first()
        if key_count != row_count:
            raise ValueError(
                f"rows for {self.path} have a null or repeated key {tuple(key_columns)}"
            )
        if (
            affected_partitions := staging.partitions()
            & self.finish_writes().partitions()
        ):
            staging._save(
                self.read(affected_partitions).join(
                    incoming_df, list(key_columns), "left_anti"
                )
            )
        self._publish(staging, _REPLACE)
        return row_count

    def finish_writes(self) -> Self:
        """Apply any pending committed write. Jobs call this before reading data they rewrite."""
        if not (write_name := self._unfinished_write()):
            return self
        root = self._root()
        ready_path = root / "_writes/ready" / write_name
        for entry in ready_path.names():
            source, target = ready_path / entry, root / entry
            if write_name.startswith(_APPEND) and target.exists():
                for file in source.names():
                    (source / file).rename(target / file)
                continue
            if write_name.startswith(_REPLACE) and target.exists():
                target.rename(
                    (root / "_writes/replaced" / write_name).make_folder() / entry
                )
            if self.partition_by or not source.is_folder():
                source.rename(target)
        ready_path.rename((root / "_writes/done").make_folder() / write_name)
        return self

    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _as_pattern(self) -> str:
        """Return the path as a glob pattern, so that Spark lists the files directly.

        Given a file sink's folder, Spark would ignore files from all other writers. A glob also
        lets a stream read a single file, or a folder that has not been created yet.
        """
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def _at(self, subfolder: str) -> Self:
        return dataclasses.replace(self, path=f"{self.path}/{subfolder}")

    def _unfinished_write(self) -> str | None:
        root = self._root()
        pending_writes = (
            (root / "_writes/ready").names() if root.holds("_writes") else []
        )
        return pending_writes[0] if pending_writes else None

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        root = self._root()
        reader = self.spark.read.schema(self.schema)
        if partitions is not None:
            paths = [
                str(root / name)
                for name in sorted(partitions)
                if (root / name).exists()
            ]
            reader = reader.option("basePath", self.path)
        elif root.holds("_spark_metadata"):
            paths = [self._as_pattern()]
        else:
            paths = [self.path] if root.exists() else []
        return (
            reader.parquet(*paths).to(self.schema)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _has_made(self, mode: str, write_id: str | None) -> bool:
        done_path = self.finish_writes()._root() / "_writes/done"
        return write_id is not None and (done_path / f"{mode}-{write_id}").exists()

    def _draft(self, df: DataFrame) -> Self:
        # Spark cannot read mixed partition layouts, and ignores files next to partition folders.
        if self.partition_by and (
            detect_partition_column(self.spark, self.path)
            not in (None, self.partition_by)
            or self._root().holds("*.parquet")
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.partition_by}")
        staging = self._at(f"_writes/drafts/{uuid.uuid4().hex}")
        staging._save(df)
        return staging

    def _publish(
        self,
        staging: Self,
        mode: str,
        write_id: str | None = None,
        emptied: Collection[str] = (),
    ) -> None:
        """Commit a staged write. An empty staged folder marks a partition to be cleared."""
        write_name = f"{mode}-{write_id or uuid.uuid4().hex}"
        tracker = own_files(self.path)
        data_file_glob = "*/*.parquet" if self.partition_by else "*.parquet"
        written_files = set(staging._root().matches(data_file_glob))
        existing_partitions = (
            self.partitions() if mode == _APPEND and self.partition_by else set()
        )
        for partition in emptied:
            (staging._root() / partition).make_folder()
        staging._root().rename(
            (self._root() / "_writes/ready").make_folder() / write_name
        )
        self.finish_writes()
        backup_path = self._root() / "_writes/replaced" / write_name
        tracker.note_replaced(
            backup_path, set(backup_path.matches(data_file_glob)), self.versions_kept
        )
        tracker.note_write(written_files, stored_folders=existing_partitions)

    def _save(self, df: DataFrame) -> None:
        df = df.to(self.schema)
        partition_columns = [self.partition_by] if self.partition_by else []
        if partition_columns:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, *self.sort_by
            )
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(
            self.path,
            mode="append",
            partitionBy=partition_columns,
            compression="snappy",
        )
