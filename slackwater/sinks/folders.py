"""Folder operations on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slackwater.session import is_local

METADATA_FILE = "_notes.json"


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path = self._path.toString()
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def numbered(self, label: str) -> list[int]:
        """List the numbers of the subfolders named ``<label>=<number>``, in ascending order."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{label}=")
        )

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        if not self.exists():
            self._made_here = self._fs.mkdirs(self._path)
        return self

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def notes(self) -> dict:
        """Read the folder's JSON metadata file."""
        stream = self._fs.open((self / METADATA_FILE)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")
        target._made_here, self._made_here = self._made_here, False

    def discard(self) -> None:
        """Delete the folder only if this instance created it."""
        if self._made_here:
            self._fs.delete(self._path, True)
            self._made_here = False

    @contextmanager
    def drafting(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to this path on success.

        Readers never see partial output. Like Spark's streaming checkpoints, this relies on a file
        system with atomic renames.
        """
        parent = self._path.getParent().toString()
        staging = Folder(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}").create()
        try:
            yield staging
            staging.move_to(self)
        finally:
            staging.discard()

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` to the folder as Parquet files."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path)

    def write_notes(self, metadata: dict) -> None:
        """Write a JSON metadata file alongside the folder's data."""
        self.write_text(METADATA_FILE, json.dumps(metadata))


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Folder(
        spark, f"{root.rstrip('/')}/slackwater-{purpose}-{uuid.uuid4().hex}"
    ).create()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a folder from ``create_scratch_folder`` and delete it on exit."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()
