"""Read and write WARC 1.1 records (ISO 28500)."""

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    try_to_timestamp,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barolake.frames import materialize
from barolake.llm.archives.storage import (
    CORRUPT_FILE_ERRORS,
    list_archives,
    read_exactly,
    read_line,
    reading,
)

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n|\Z")
_BATCH_BYTES = 2**22
_ROW_BYTES = 1024


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, adding its content length and block digest.

    Headers whose value is None are omitted.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])
    return gzip.compress(record, compresslevel=6, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record. Header names are lowercased."""
    while line := read_line(stream):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its WARC version")
        headers, name = {}, ""
        while (header_line := read_line(stream).decode(errors="replace")).strip():
            if header_line[0] in " \t" and name:
                headers[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.lower()] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record declares no length")
        yield headers, read_exactly(stream, int(headers["content-length"]))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers, including the trailing blank line, and payload.

    Non-HTTP content is returned entirely as payload.
    """
    header_end = (
        _END_OF_HTTP_HEADERS.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    return block[:header_end], block[header_end:]


def compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def extract_http_header(name: str, headers: Column | str = "http_headers") -> Column:
    """Extract the first value of the named HTTP header, or null if it is missing or empty."""
    value = regexp_extract(headers, rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of bounded size."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in ``directory``.

    Returns the columns ``record_type``, ``record_id``, ``url``, ``captured_at``, ``refers_to``,
    ``path``, ``headers``, ``http_headers`` and ``payload``. Missing WARC headers yield null, and
    the result is empty if no files match. A corrupt file fails the job with its path in the error.
    """
    files_df = list_archives(spark, directory, "warc")
    get_header = col("headers").getItem
    records_df = files_df.repartitionByRange(
        max(1, len(files_df.inputFiles())), "path"
    ).mapInArrow(
        lambda batches: to_record_batches(_read_warc_rows(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records_df.select(
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-target-uri").alias("url"),
        try_to_timestamp(get_header("warc-date")).alias("captured_at"),
        get_header("warc-refers-to").alias("refers_to"),
        "*",
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return response, resource and revisit records with their full payload size and SHA-256.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored bytes. A revisit inherits
    both from the record it refers to, along with that record's ``http_headers`` as
    ``original_http_headers``. All three are null if that record is not in ``records_df``.
    """
    captures_df = materialize(
        records_df.where(col("record_type").isin("response", "resource", "revisit"))
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .drop("headers", "payload")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type") == "revisit"
    stored_df = captures_df.where(~is_revisit)
    originals_df = stored_df.select(
        col("record_id").alias("refers_to"),
        col("http_headers").alias("original_http_headers"),
        *payload_cols,
    )
    revisits_df = (
        captures_df.where(is_revisit)
        .drop(*payload_cols)
        .join(originals_df, "refers_to", "left")
    )
    return stored_df.unionByName(revisits_df, allowMissingColumns=True)


def _read_warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with reading(path) as stream:
                for headers, block in read_records(stream):
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_headers, payload = (
                        split_http(block) if is_http else (b"", block)
                    )
                    yield path, headers, http_headers.decode(errors="replace"), payload
        except CORRUPT_FILE_ERRORS as error:
            raise ValueError(f"{path} is damaged: {error}") from error
