"""Tests for converting ARC to WARC and reading it back. All archives and corruption are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barolake.llm.archives import arc, warc
from barolake.llm.archives.conversion import convert_arc_files
from barolake.llm.archives.storage import writing

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_arc_record(version, url, content, date="19961104142103", kind="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    header_line = f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n"
    return header_line.encode("latin-1") + content + b"\n"


def make_file_header(version):
    description = f"{version} 0 Made up\nURL IP-address and so on\n".encode()
    return make_arc_record(
        version, "filedesc://old.arc", description, kind="text/plain"
    )


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "old files").mkdir()
    return tmp_path / "old files", tmp_path / "new files"


def test_parses_v1_and_v2_headers_and_delimits_content_by_length():
    embedded_record = make_arc_record(1, "http://decoy.example/", b"inside")
    archive = make_file_header(1) + make_arc_record(
        1, "http://a.example/a b", embedded_record, "199611041421", "a; b"
    )
    archive += (
        b"\n"
        + make_file_header(2)
        + make_arc_record(2, "http://b.example/", b"", kind="no-type")
    )
    _, first, _, second = arc.read_records(io.BytesIO(archive))
    captured_at = datetime(1996, 11, 4, 14, 21, tzinfo=UTC)
    assert first[1:] == (
        "http://a.example/a b",
        "192.0.2.7",
        captured_at,
        "a; b",
        None,
        embedded_record,
    )
    assert second[4:] == (None, "fac069150613fe55599cc7fa88aa089d", b"")
    assert archive[second.offset :].startswith(b"http://b.example/")


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_arc_record(1, "http://a.example/", b"x"), "no header"),
        (make_file_header(3), "version 1 or 2"),
        (
            make_file_header(2) + make_arc_record(1, "http://a.example/", b"x"),
            "no header of version 2",
        ),
        (
            make_file_header(1)
            + make_arc_record(1, "http://a.example/", b"12345")[:-3],
            "declares 5 bytes",
        ),
        (
            make_file_header(1) + b"http://a.example/ - 19961104142103 text/html -4\n",
            "no length",
        ),
    ],
)
def test_rejects_malformed_arc_file(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(arc.read_records(io.BytesIO(content)))


def test_conversion_sets_warc_headers_and_is_deterministic(spark, folders):
    source, target = folders
    large_payload = bytes(range(256)) * 40_000
    contents = {
        "http://a.example/caf\xe9 1": HTTP_HEADER + large_payload,
        "dns:a.example": b"A",
        "ftp://a/": b"",
    }
    records = [
        make_file_header(2),
        *(make_arc_record(2, *entry) for entry in contents.items()),
    ]
    (source / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (manifest_row,) = convert_arc_files(spark, str(source), str(target)).collect()
    assert manifest_row[2:] == (4, 0, None)

    rows = warc.read_warc(spark, str(target)).collect()
    assert [
        (row.record_type, row.url, row.headers["content-type"]) for row in rows
    ] == [
        ("warcinfo", None, "text/plain"),
        (
            "response",
            "http://a.example/caf%E9%201",
            "application/http;msgtype=response",
        ),
        ("response", "dns:a.example", "text/dns"),
        ("resource", "ftp://a/", "text/html"),
    ]
    assert [row.http_headers.encode() + row.payload for row in rows[1:]] == [
        *contents.values()
    ]
    assert len({row.record_id for row in rows}) == 4
    headers = rows[1].headers
    assert headers["warc-date"] == "1996-11-04T14:21:03Z"
    assert (
        headers["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(large_payload).hexdigest()}"
    )
    assert (
        headers["warc-block-digest"]
        == f"sha256:{hashlib.sha256(HTTP_HEADER + large_payload).hexdigest()}"
    )

    warc_bytes = (target / "a.arc.gz.warc.gz").read_bytes()
    first_member = zlib.decompressobj(wbits=31).decompress(warc_bytes)
    assert first_member.count(b"WARC/1.1\r\n") == 1 and first_member.endswith(
        b"\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, str(source), str(target))
    convert_arc_files(spark, str(source), f"{target}/again")
    assert [file.read_bytes() for file in (target / "again").iterdir()] == [warc_bytes]


def test_duplicates_of_at_least_100_bytes_become_revisits_across_files(spark, folders):
    source, target = folders
    captures = [
        (1, 100, 2003),
        (2, 100, 2001),
        (1, 99, 2004),
        (2, 99, 2005),
        (2, 100, 2001),
    ]
    for version in (1, 2):
        records = [
            make_arc_record(
                version,
                f"http://a.example/{year}",
                HTTP_HEADER + b"x" * size,
                f"{year}0101000000",
            )
            for capture_version, size, year in captures
            if capture_version == version
        ]
        (source / f"{version}.arc").write_bytes(
            make_file_header(version) + b"".join(records)
        )

    def convert_and_list_captures(subfolder, **options):
        convert_arc_files(spark, str(source), f"{target}/{subfolder}", **options)
        captures_df = warc.list_captures(warc.read_warc(spark, f"{target}/{subfolder}"))
        return sorted(
            captures_df.select(
                F.year("captured_at"), "record_type", "payload_bytes"
            ).collect()
        )

    below_threshold = [(2004, "response", 99), (2005, "response", 99)]
    revisit = (2001, "revisit", 100)
    assert convert_and_list_captures("dated") == [
        (2001, "response", 100),
        revisit,
        (2003, "revisit", 100),
        *below_threshold,
    ]
    precedence = when(col("url").endswith("2003"), 5)
    actual = convert_and_list_captures("preferred", precedence=precedence)
    assert actual == [revisit, revisit, (2003, "response", 100), *below_threshold]


def test_corrupt_file_is_partially_converted_and_reported(spark, folders):
    source, target = folders
    last_member = gzip.compress(
        make_arc_record(1, "http://a.example/", HTTP_HEADER + bytes(range(256)))
    )
    (source / "cut.arc.gz").write_bytes(
        gzip.compress(make_file_header(1)) + last_member[:-40]
    )
    (source / "text.arc").write_bytes(b"not an archive\n")
    manifest = (
        convert_arc_files(spark, str(source), str(target)).orderBy("arc_path").collect()
    )
    assert [(row.records, row.error is None) for row in manifest] == [
        (1, False),
        (0, False),
    ]
    assert warc.read_warc(spark, str(target)).count() == 1
    (target / "bad.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PythonException, match="bad.warc is damaged"):
        warc.read_warc(spark, str(target)).collect()


def test_reads_folded_headers_from_other_writers():
    record = b"WARC/1.0\r\nwarc-TYPE: metadata\r\nNote: a\r\n\tb\r\n"
    record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    headers = {"warc-type": "metadata", "note": "a b", "content-length": "2"}
    assert list(warc.read_records(io.BytesIO(record * 2))) == [(headers, b"hi")] * 2


def test_interrupted_write_leaves_no_archive_and_empty_input_returns_no_rows(
    spark, folders
):
    source, target = folders
    with pytest.raises(InterruptedError), writing(f"{source}/half.arc") as stream:
        stream.write(make_file_header(1))
        raise InterruptedError
    assert convert_arc_files(spark, str(source), str(target)).collect() == []
    assert warc.list_captures(warc.read_warc(spark, str(target))).collect() == []
