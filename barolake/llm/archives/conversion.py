"""Convert a directory of legacy ARC files to WARC, deduplicating payloads.

The files are read twice. The first pass builds a record index, which Spark uses to identify
revisits. The second streams each ARC file into a WARC file. Payloads are never shuffled, and each
task holds one record in memory at a time.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from barolake.frames import materialize
from barolake.llm.archives.arc import FILE_HEADER_PREFIX, ArcRecord, read_records
from barolake.llm.archives.storage import (
    CORRUPT_FILE_ERRORS,
    list_archives,
    reading,
    writing,
)
from barolake.llm.archives.warc import (
    compute_digest,
    encode_record,
    to_record_batches,
    split_http,
)
from barolake.operators.joins import lookup_join
from barolake.sources.files import StoragePath

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_headers": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "arc_path": pa.string(),
        "warc_path": pa.string(),
        "records": pa.int64(),
        "revisits": pa.int64(),
        "error": pa.string(),
    }
)


class _ConvertedRecord(NamedTuple):
    offset: int
    headers: dict[str, str | None]
    http_headers: bytes
    payload: bytes


def convert_arc_files(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write ``NAME.warc.gz`` for each file ``NAME`` that ends in ``.arc`` or ``.arc.gz``.

    File headers become ``warcinfo`` records, HTTP and DNS responses become ``response`` records,
    and everything else becomes a ``resource``. Among responses with an identical payload of at
    least ``min_revisit_bytes``, the one with the lowest ``precedence`` value stores the payload and
    the others become ``revisit`` records referring to it. ``precedence`` is an expression over
    ``url``, ``date`` and ``http_headers``. Nulls sort last, and ties are broken by path and offset.
    Smaller payloads, including empty ones, are always stored. Duplicate records are not merged.

    Record IDs are derived from file name, offset and content, so task retries write identical
    bytes. Raises ``FileExistsError`` if ``warc_dir`` already contains WARC files.

    Returns a manifest with each file's ``arc_path``, ``warc_path``, ``records`` and ``revisits``.
    A corrupt file is converted as far as it can be read and has its ``error`` set. The manifest is
    empty if there are no input files.
    """
    output_dir = StoragePath(spark, warc_dir)
    if output_dir.holds("*.warc.gz"):
        raise FileExistsError(f"{warc_dir} already holds WARC files")
    output_uri = output_dir.make_folder().qualified()
    files_df = list_archives(spark, arc_dir, "arc")
    num_partitions = max(1, len(files_df.inputFiles()))
    index_df = files_df.repartitionByRange(num_partitions, "path").mapInArrow(
        lambda batches: to_record_batches(_iter_index_rows(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    rank = col(precedence) if isinstance(precedence, str) else precedence
    index_df = index_df.where(col("payload_bytes") >= min_revisit_bytes).withColumn(
        "rank", rank
    )
    revisits_df = _find_revisits(materialize(index_df.drop("http_headers")))
    return materialize(
        files_df.unionByName(revisits_df, allowMissingColumns=True)
        .repartition(num_partitions, "path")
        .sortWithinPartitions("path", asc_nulls_last("offset"))
        .mapInArrow(
            lambda batches: to_record_batches(
                _convert_files(batches, output_uri), _MANIFEST_SCHEMA
            ),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )


def _find_revisits(index_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``offset`` of each revisit, with the ``original`` it refers to."""
    sort_key = struct(isnull("rank"), "rank", "path", "offset")
    original = min_by(struct("record_id", "url", "date"), sort_key).alias("original")
    originals_df = index_df.groupBy("payload_digest").agg(
        original, count("*").alias("copies")
    )
    return (
        lookup_join(index_df, originals_df.where(col("copies") > 1), ["payload_digest"])
        .where(col("record_id") != col("original.record_id"))
        .select("path", "offset", "original")
    )


def _iter_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    get_fields = itemgetter(
        "WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest"
    )
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        # Ignore corruption here; the second pass hits the same error and reports it.
        with suppress(*CORRUPT_FILE_ERRORS):
            for offset, headers, http_headers, payload in _iter_converted_records(path):
                if headers["WARC-Type"] == "response":
                    http_header_text = http_headers.decode(errors="replace")
                    yield path, offset, *get_fields(headers), len(
                        payload
                    ), http_header_text


def _convert_files(
    batches: Iterator[pa.RecordBatch], output_uri: str
) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, revisits in groupby(rows, itemgetter("path")):
        warc_path = f"{output_uri}/{_warc_name(path)}"
        yield path, warc_path, *_convert_file(path, warc_path, revisits)


def _convert_file(
    path: str, warc_path: str, revisits: Iterator[dict]
) -> tuple[int, int, str | None]:
    """Convert one ARC file and return its record count, revisit count and error, if any.

    ``revisits`` yields the file's revisits in offset order, then a sentinel row with a null offset.
    """
    record_count = 0
    revisit_count = 0
    next_revisit = next(revisits)
    with writing(warc_path) as stream:
        try:
            for offset, headers, http_headers, payload in _iter_converted_records(path):
                if offset == next_revisit["offset"]:
                    headers, payload = (
                        headers | _build_revisit_headers(next_revisit["original"]),
                        b"",
                    )
                    revisit_count, next_revisit = revisit_count + 1, next(revisits)
                stream.write(encode_record(headers, http_headers + payload))
                record_count += 1
        except CORRUPT_FILE_ERRORS as error:
            return record_count, revisit_count, str(error)
    return record_count, revisit_count, None


def _iter_converted_records(path: str) -> Iterator[_ConvertedRecord]:
    file_name = _warc_name(path)
    with reading(path) as stream:
        yield from (_to_warc(record, file_name) for record in read_records(stream))


def _to_warc(record: ArcRecord, file_name: str) -> _ConvertedRecord:
    http_headers, payload = split_http(record.content)
    payload_digest = compute_digest(payload)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{file_name}#{record.offset};{payload_digest}"
    )
    record_type, content_type = _get_record_types(record, is_http=bool(http_headers))
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": record.captured_at.isoformat().replace("+00:00", "Z"),
        "Content-Type": _encode_header_value(content_type, also=" "),
    }
    if record_type == "warcinfo":
        headers["WARC-Filename"] = _encode_header_value(file_name, also=" ")
    else:
        headers["WARC-Target-URI"] = _encode_header_value(record.url)
        headers["WARC-IP-Address"] = _encode_header_value(record.ip)
        headers["WARC-Payload-Digest"] = payload_digest
        headers["ARC-Checksum"] = _encode_header_value(record.checksum)
    return _ConvertedRecord(record.offset, headers, http_headers, payload)


def _get_record_types(record: ArcRecord, is_http: bool) -> tuple[str, str]:
    """Return the WARC record type and the content type of its block."""
    if record.url.startswith(FILE_HEADER_PREFIX):
        return "warcinfo", "text/plain"
    if is_http:
        return "response", "application/http;msgtype=response"
    if record.url.startswith("dns:"):
        return "response", "text/dns"
    return "resource", record.content_type or "application/octet-stream"


def _build_revisit_headers(original: dict) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }


def _encode_header_value(value: str | None, also: str = "") -> str | None:
    """Percent-encode characters not allowed in a header value, including legacy-encoded bytes."""
    return value and quote(
        value, safe=string.punctuation + also, errors="surrogateescape"
    )


def _warc_name(arc_path: str) -> str:
    return f"{arc_path.rpartition('/')[2]}.warc.gz"
