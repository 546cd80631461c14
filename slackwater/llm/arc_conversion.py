"""Convert legacy ARC archives to WARC, deduplicating large payloads.

The first pass indexes the archives, and the second rewrites each one as a WARC file. In between,
Spark groups the index by payload hash, so the payloads themselves are never shuffled.
"""

import hashlib
import ipaddress
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from slackwater.llm.arc import ArcRecord, CorruptRecord, parse_arc
from slackwater.llm.archive_files import (
    create_archive,
    list_archives,
    open_archive,
    scan_archives,
)
from slackwater.llm.skew import salted_lookup
from slackwater.llm.warc import format_record, compute_warc_digest, split_http
from slackwater.operators.reuse import checkpoint_to_storage
from slackwater.session import get_shuffle_partitions
from slackwater.sinks.folders import Folder

INDEX_SCHEMA = (
    "path string, position bigint, damage string, version int, record_id string, url string, "
    "date timestamp, http_headers string, payload_bytes bigint, payload_sha256 binary"
)
REPORT_SCHEMA = (
    "source string, target string, records bigint, revisits bigint, damaged bigint"
)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def index_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Index ``.arc`` and ``.arc.gz`` files, one row per capture or corrupt range (``damage``)."""
    read_rows = partial(_index_rows, Folder(spark, folder).path)
    return scan_archives(list_archives(spark, folder, "arc"), read_rows, INDEX_SCHEMA)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Convert each ARC file under ``source`` to a WARC file in the new directory ``target``.

    The filedesc record becomes a ``warcinfo`` record, HTTP captures become ``response`` records and
    other captures become ``resource`` records. Each gets its digests and a deterministic ID.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. Only the
    first keeps its payload, in ascending order of ``precedence``, an expression over the
    ``index_arc`` columns that defaults to the capture date. Nulls sort last, and ties are broken by
    path and position. The rest, including exact duplicates of the first, become ``revisit`` records.

    Empty payloads are converted normally, and each payload must fit in a task's memory. Corrupt
    byte ranges are skipped and counted.

    Returns:
        One row per file (no rows for an empty directory): ``source``, ``target`` and the counts of
        ``records``, ``revisits`` and ``damaged`` byte ranges.
    """
    source_folder = Folder(spark, source)
    target_folder = Folder(spark, target)
    if target_folder.exists():
        raise FileExistsError(f"{target} exists already")
    large_captures = index_arc(spark, source).filter(
        col("payload_bytes") >= min_revisit_bytes
    )
    revisits = _find_revisits(
        large_captures, col("date") if precedence is None else precedence
    )
    converter = _ArcToWarcConverter(
        source_folder.path, target_folder.create().path, compression_level
    )

    num_partitions = get_shuffle_partitions(spark)
    files = (
        list_archives(spark, source, "arc")
        .repartition(num_partitions, "path")
        .groupBy("path")
    )
    report = files.cogroup(
        revisits.repartition(num_partitions, "path").groupBy("path")
    ).applyInArrow(
        lambda file_group, file_revisits: converter.convert(file_group, file_revisits),
        REPORT_SCHEMA,
    )
    return checkpoint_to_storage(report, "conversion-report")


def _find_revisits(index: DataFrame, precedence: Column) -> DataFrame:
    """Return the path, position and ``original`` of each response with a duplicate payload."""
    sort_key = struct(
        precedence.isNull().alias("last"), precedence.alias("by"), "path", "position"
    )
    capture = struct("record_id", "url", "date")
    responses = index.filter(col("http_headers") != "").select(
        "payload_sha256", sort_key.alias("claim"), capture.alias("capture")
    )
    responses = checkpoint_to_storage(responses, "arc-index")
    payload_groups = responses.groupBy("payload_sha256").agg(
        F.min(struct("claim", "capture")).alias("first"), count("*").alias("captures")
    )
    duplicate_groups = payload_groups.filter("captures > 1")
    duplicates = salted_lookup(
        responses.drop("capture"), duplicate_groups, ["payload_sha256"], "claim"
    )
    return duplicates.filter(col("claim") != col("first.claim")).select(
        "claim.path", "claim.position", col("first.capture").alias("original")
    )


def _index_rows(folder: str, path: str) -> Iterator[dict]:
    relative_path = _relative_path(folder, path)
    with open_archive(path) as stream:
        for record in parse_arc(stream):
            location = {"path": path, "position": record.position}
            if isinstance(record, CorruptRecord):
                yield location | {"damage": record.reason}
            elif not record.describes_file:
                http_headers, payload = split_http(record.block)
                yield location | {
                    "version": record.version,
                    "record_id": _record_id(relative_path, record),
                    "url": record.url,
                    "date": record.date,
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_sha256": hashlib.sha256(payload).digest(),
                }


@dataclass(frozen=True)
class _ArcToWarcConverter:
    """Converts one file at a time, mirroring the ``source`` directory layout under ``target``."""

    source: str
    target: str
    compression_level: int

    def convert(self, file_group: pa.Table, revisits: pa.Table) -> pa.Table:
        path = file_group["path"][0].as_py()
        relative_path = _relative_path(self.source, path)
        target = (
            f"{self.target}/" + re.sub(r"\.arc\.gz$", "", relative_path) + ".warc.gz"
        )
        originals = dict(
            zip(revisits["position"].to_pylist(), revisits["original"].to_pylist())
        )
        num_records = num_corrupt = 0
        with open_archive(path) as arc_stream, create_archive(target) as warc_stream:
            for record in parse_arc(arc_stream):
                if isinstance(record, CorruptRecord):
                    num_corrupt += 1
                    continue
                headers, block = _to_warc_record(
                    record, originals.get(record.position), target
                )
                headers["WARC-Record-ID"] = _record_id(relative_path, record)
                headers["WARC-Date"] = _timestamp(record.date)
                warc_stream.write(format_record(headers, block, self.compression_level))
                num_records += 1
        counts = {
            "records": num_records,
            "revisits": len(originals),
            "damaged": num_corrupt,
        }
        return pa.Table.from_pylist([{"source": path, "target": target} | counts])


def _to_warc_record(
    record: ArcRecord, original: dict | None, target: str
) -> tuple[dict, bytes]:
    """Return the type-specific headers and the content block of the equivalent WARC record."""
    if record.describes_file:
        fields = (
            "format: WARC File Format 1.1\r\n"
            f"description: converted from {_quote_url(record.url)}, ARC version {record.version}\r\n"
        )
        return {
            "WARC-Type": "warcinfo",
            "WARC-Filename": posixpath.basename(target),
            "Content-Type": "application/warc-fields",
        }, fields.encode()

    http_headers, payload = split_http(record.block)
    media_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers = {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Target-URI": _quote_url(record.url),
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else media_type
        ),
    }
    if _is_known_address(record.ip_address):
        headers["WARC-IP-Address"] = record.ip_address
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _quote_url(original["url"]),
            "WARC-Refers-To-Date": _timestamp(original["date"]),
        },
        http_headers,
    )


def _relative_path(folder: str, path: str) -> str:
    """Return the path relative to ``folder``, a unique key that is stable if the folder moves."""
    return path.removeprefix(folder).lstrip("/") or posixpath.basename(path)


def _record_id(relative_path: str, record: ArcRecord) -> str:
    record_key = (
        f"{relative_path}#{record.position}/{_timestamp(record.date)}/{record.url}"
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _timestamp(date: datetime) -> str:
    return date.astimezone(timezone.utc).isoformat().replace("+00:00", "Z")


def _quote_url(url: str) -> str:
    return quote(url, safe=punctuation)


def _is_known_address(address: str) -> bool:
    try:
        return not ipaddress.ip_address(address).is_unspecified
    except ValueError:
        return False
