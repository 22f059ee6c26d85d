"""Archive file I/O on shared storage. Spark lists the files, and tasks stream their records."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Errors raised when reading a truncated or corrupt archive. Storage failures are not included.
CORRUPT_FILE_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_LINE_BYTES = 2**24
_BYTES_PER_READ = 2**24


def list_archives(spark: SparkSession, directory: str, extension: str) -> DataFrame:
    """List the ``path`` of each file in ``directory`` with ``extension``, with or without ``.gz``."""
    pattern = f"*.{{{extension},{extension}.gz}}"
    return spark.read.load(directory, "binaryFile", pathGlobFilter=pattern).select(
        "path"
    )


@contextmanager
def reading(uri: str) -> Iterator[BinaryIO]:
    """Open a file for binary reading, transparently decompressing gzip."""
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )


@contextmanager
def writing(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    This prevents a failed task from leaving a partial file at the destination.
    """
    filesystem, path = _resolve_filesystem(uri)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_line(stream: BinaryIO) -> bytes:
    """Read one line, including its terminator. Return empty bytes at EOF."""
    line = stream.readline(_MAX_HEADER_LINE_BYTES)
    if line and not line.endswith(b"\n"):
        raise ValueError("a header line does not end")
    return line


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes.

    Reads in chunks, so memory use is bounded by the actual data even if ``length`` is corrupt.
    """
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, _BYTES_PER_READ))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(
            f"a record declares {length} bytes but has {length - remaining}"
        )
    return b"".join(chunks)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI or local path to an Arrow filesystem and path.

    Hadoop URIs are not percent-encoded, and use the ``s3a`` scheme for S3.
    """
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
