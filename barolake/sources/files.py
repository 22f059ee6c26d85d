"""Path operations for any Hadoop-compatible file system."""

import copy
from collections.abc import Iterator
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A minimal ``pathlib``-style wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child._location = f"{self._location}/{name}"
        return child

    def qualified(self) -> str:
        """Return the fully qualified URI (with scheme and host), unambiguous across machines."""
        return self._system.makeQualified(self._path()).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path())

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path())

    def holds(self, pattern: str) -> bool:
        """Return whether this is a folder with a matching entry. HDFS cannot glob under a file."""
        return self.is_folder() and bool(
            self._system.globStatus((self / pattern)._path())
        )

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark hides. Empty if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> Iterator[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = self._system.globStatus((self / pattern)._path()) or []
        depth = pattern.count("/") + 1
        return (
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in statuses
        )

    def make_folder(self) -> Self:
        self._system.mkdirs(self._path())
        return self

    def rename(self, target: Self) -> None:
        """Move this path to ``target``. The target must not exist, but its parent must."""
        if not self._system.rename(self._path(), target._path()):
            raise OSError(f"could not move {self} to {target}")

    def remove_file(self) -> None:
        self._system.delete(self._path(), False)

    def remove_if_empty(self) -> None:
        if self.is_folder() and not self._system.listStatus(self._path()):
            self._system.delete(self._path(), False)

    def remove_at_exit(self) -> None:
        """Delete this folder on application exit. Use only for folders the caller just created."""
        self._system.deleteOnExit(self._path())

    def _path(self) -> JavaObject:
        return self._path_class(self._location)
