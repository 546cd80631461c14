"""Write WARC (ISO 28500) records and read WARC archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, try_to_timestamp

from slackwater.llm.arc import READ_CHUNK_BYTES, read_up_to
from slackwater.llm.archive_files import list_archives, open_archive, scan_archives

RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_sha1 string, intact boolean, http_headers string, payload binary"
)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into headers (with status line) and payload; no headers if not HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\r?\n\r?\n", block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_headers`` column; null if missing or empty."""
    value = regexp_extract("http_headers", rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1)
    return nullif(value, lit(""))


def compute_warc_digest(content: bytes) -> str:
    """Compute a digest in the conventional WARC header format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    headers: dict[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    headers = headers | {
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])
    return gzip.compress(record, compression_level, mtime=0)


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline(READ_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        yield headers, read_up_to(stream, int(headers["content-length"]))


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    ``payload_sha1`` is hex-encoded. For a revisit record it is the declared digest of the omitted
    payload. ``intact`` is true if the block matches its declared length and SHA-1 digest. A
    malformed digest never matches a block, and is reported undecoded for revisit records.
    """
    records = scan_archives(
        list_archives(spark, directory, "warc"), _read_records, RECORD_SCHEMA
    )
    return records.withColumn("date", try_to_timestamp("date"))


def _read_records(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for headers, block in parse_warc(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_headers, payload = split_http(block) if is_http else (b"", block)
            if headers.get("warc-type") == "revisit":
                payload_sha1 = _parse_declared_sha1(
                    headers.get("warc-payload-digest", "")
                )
            else:
                payload_sha1 = hashlib.sha1(payload).hexdigest()
            block_sha1 = _parse_declared_sha1(headers.get("warc-block-digest", ""))
            is_complete = len(block) == int(headers["content-length"])
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "payload_sha1": payload_sha1,
                "intact": is_complete
                and block_sha1 in (None, hashlib.sha1(block).hexdigest()),
                "http_headers": http_headers.decode("latin-1"),
                "payload": payload,
            }


def _parse_declared_sha1(digest_header: str) -> str | None:
    algorithm, _, value = digest_header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    is_base32 = re.fullmatch("[A-Za-z2-7]{32}", value)
    return base64.b32decode(value, casefold=True).hex() if is_base32 else value.lower()
