"""Parser for the legacy ARC format, versions 1 and 2.

A file is a sequence of records, each a header line followed by a block of the declared length. The
first record, ``filedesc://``, declares the version, which determines the header fields.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

# Header fields by ARC version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
DESCRIPTION_SCHEME = "filedesc://"
READ_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record at byte offset ``position`` in the uncompressed file."""

    position: int
    version: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    block: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is the leading ``filedesc://`` record rather than a capture."""
        return self.url.startswith(DESCRIPTION_SCHEME)


@dataclass(frozen=True)
class CorruptRecord:
    """An unparseable byte range starting at offset ``position``."""

    position: int
    reason: str


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield a file's records, reporting each corrupt range once and resuming at the next header."""
    version, position, resyncing = None, 0, False
    try:
        while line := stream.readline(READ_CHUNK_BYTES):
            start, position = position, position + len(line)
            text = line.decode(errors="replace").strip("\r\n")
            if not text:
                continue
            # The filedesc header precedes the version declaration, so try both layouts.
            is_filedesc = text.startswith(DESCRIPTION_SCHEME)
            layouts = HEADER_FIELDS if is_filedesc or version is None else [version]
            headers = {
                candidate: _parse_header(text, HEADER_FIELDS[candidate])
                for candidate in layouts
            }
            layout = next(
                (candidate for candidate in layouts if headers[candidate]), None
            )
            if layout is None:
                if not resyncing:
                    yield CorruptRecord(start, "malformed header")
                resyncing = True
                continue

            *fields, length = headers[layout]
            block, resyncing = read_up_to(stream, length), False
            position += len(block)
            if is_filedesc:
                version_match = re.match(rb"([12]) ", block)
                version = layout = int(version_match[1]) if version_match else layout
            if len(block) < length:
                yield CorruptRecord(start, "truncated record")
            else:
                yield ArcRecord(start, layout, *fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRecord(position, "broken compression")


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF, in chunks so a corrupt length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_header(line: str, field_names: tuple[str, ...]) -> tuple | None:
    """Return a header's URL, IP address, date, content type and length, or None if malformed.

    Fields are split from the right because URLs may contain spaces.
    """
    fields = dict(zip(field_names, line.rsplit(" ", len(field_names) - 1)))
    if not re.fullmatch("[0-9]{1,18}", fields.get("length", "")):
        return None
    # Some crawlers omitted the seconds, and others added fractional seconds.
    if not re.fullmatch("[0-9]{12,17}", fields["date"]):
        return None
    try:
        date = datetime.strptime(fields["date"].ljust(14, "0")[:14], "%Y%m%d%H%M%S")
    except ValueError:
        return None
    date = date.replace(tzinfo=timezone.utc)
    return (
        fields["url"],
        fields["ip_address"],
        date,
        fields["content_type"],
        int(fields["length"]),
    )
