"""Web archive file I/O. Work is partitioned by file, and tasks stream files record by record."""

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slackwater.session import get_shuffle_partitions

GZIP_MAGIC = b"\x1f\x8b"
BYTES_PER_BATCH = 4 << 20
BYTES_PER_ROW = 1024


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each plain or gzipped file with the given extension."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*.{{{extension},{extension}.gz}}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def scan_archives(
    files: DataFrame, read_rows: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``read_rows`` to each path, passing the rows to Spark in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in read_rows(path):
                rows.append(row)
                batch_bytes += BYTES_PER_ROW + len(row.get("payload", b""))
                if batch_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.mapInArrow(scan_partition, schema)


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    fs, path = _resolve_filesystem(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == GZIP_MAGIC
            else stream
        )


@contextmanager
def create_archive(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so task retries are safe."""
    fs, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(location, safe=":/@")))
