"""Reader for ARC files, versions 1 and 2 (Burner and Kahle, "ARC File Format", 1996).

A record is one header line followed by content of the declared length. A file begins with a
``filedesc://`` record, whose content starts with the format version of the subsequent headers.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from barolake.llm.archives.storage import read_exactly, read_line

# Header fields for each version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<filename>\S+)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d+)", re.ASCII),
    b"2": re.compile(
        rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d+)", re.ASCII
    ),
}
FILE_HEADER_PREFIX = "filedesc://"


class ArcRecord(NamedTuple):
    """A parsed ARC record. Missing fields are None.

    ``offset`` is the byte offset of the header line in the uncompressed file.
    """

    offset: int
    url: str
    ip: str | None
    captured_at: datetime
    content_type: str | None
    checksum: str | None
    content: bytes


def read_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield every record, including file headers. Concatenated files may differ in version.

    Raises ``ValueError`` if a header does not match the version or declares an incorrect length.
    """
    version, offset = None, 0
    while raw_line := read_line(stream):
        if line := raw_line.decode(errors="surrogateescape").strip("\r\n"):
            length = line.rpartition(" ")[2]
            if not length.isdecimal():
                raise ValueError(f"the line at byte {offset} declares no length")
            content = read_exactly(stream, int(length))
            if line.startswith(FILE_HEADER_PREFIX):
                version = content.partition(b" ")[0]
            yield _parse_record(offset, line, version, content)
            offset += len(content)
        offset += len(raw_line)


def _parse_record(
    offset: int, line: str, version: bytes | None, content: bytes
) -> ArcRecord:
    if version not in _HEADER_PATTERNS:
        raise ValueError("the file has no header that declares ARC version 1 or 2")
    if not (match := _HEADER_PATTERNS[version].fullmatch(line)):
        raise ValueError(
            f"the line at byte {offset} is no header of version {version.decode()}"
        )
    null_values = ("", "-", "0.0.0.0", "no-type")
    fields = {
        name: value
        for name, value in match.groupdict().items()
        if value not in null_values
    }
    date_digits = match["date"].ljust(14, "0")
    return ArcRecord(
        offset,
        match["url"],
        fields.get("ip"),
        datetime.fromisoformat(f"{date_digits[:8]}T{date_digits[8:14]}Z"),
        fields.get("content_type"),
        fields.get("checksum"),
        content,
    )
