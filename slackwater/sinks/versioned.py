"""A versioned Parquet table with atomic replacement of multiple partitions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod
from pyspark.sql.types import StructType

from slackwater.sinks.folders import Folder
from slackwater.sources.loads import AppliedRanges

# Periods map to partitions modulo this number, so the partition list fits on the driver even when
# clocks are badly skewed.
NUM_PARTITIONS = 4096


def partition_of(period: Column) -> Column:
    """Return the partition ID for an event-time period."""
    return pmod(period, lit(NUM_PARTITIONS))


class VersionedTable:
    """A single-writer table, laid out as ``version=<number>/part=<number>``.

    Each commit writes only the affected partitions to a new version folder, whose manifest maps
    every current partition to the version that stores it. Files are never overwritten, so a failed
    commit leaves the table unchanged and concurrent reads are unaffected.

    Each ``period`` is hashed into ``buckets`` partitions by the column ``key``, so updating a few
    keys rewrites only their buckets. The bucket count is fixed by the first commit.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        period: Column,
        key: str | None = None,
        buckets: int = 1,
    ):
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.folder = folder
        self.schema = schema
        self.key = key
        self.buckets = buckets if self.version() is None else self._notes()["buckets"]
        self.partition = self.partition_within(period)

    def partition_within(self, period: Column) -> Column:
        """Return the partition ID for a row's key within ``period``."""
        if self.key is None:
            return period
        key_hash = coalesce(crc32(col(self.key).cast("string")), lit(0))
        return period * self.buckets + key_hash % self.buckets

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first commit."""
        return max(self.folder.numbered("version"), default=None)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        paths = [
            self._path(version, part)
            for part, version in self._holders().items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return (
                self.folder.spark.range(0).select().to(StructType.fromDDL(self.schema))
            )
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def loads(self) -> AppliedRanges:
        """Return the ``seq`` ranges of the applied loads recorded in the latest commit."""
        return self._notes()["loads"]

    def replace(
        self,
        df: DataFrame,
        version: int,
        partitions: Collection[int] = (),
        loads: AppliedRanges = (),
    ) -> None:
        """Replace the partitions present in ``df`` and clear any others in ``partitions``."""
        latest = self.version()
        if latest is not None and version <= latest:
            raise ValueError(f"version {version} does not follow version {latest}")
        manifest = {
            part: ver for part, ver in self._holders().items() if part not in partitions
        }
        with (self.folder / f"version={version}").drafting() as staging:
            staging.write(
                df.withColumn("part", self.partition).hint("rebalance", "part"),
                ["part"],
            )
            manifest.update(dict.fromkeys(staging.numbered("part"), version))
            staging.write_notes(
                {"holders": manifest, "loads": loads, "buckets": self.buckets}
            )

    def superseded(self) -> list[str]:
        """List the unreferenced partition folders, for a retention policy to remove."""
        manifest = self._holders()
        return [
            self._path(version, part)
            for version in self.folder.numbered("version")
            for part in (self.folder / f"version={version}").numbered("part")
            if manifest.get(part) != version
        ]

    def _notes(self) -> dict:
        latest = self.version()
        if latest is None:
            return {"holders": {}, "loads": []}
        return (self.folder / f"version={latest}").notes()

    def _holders(self) -> dict[int, int]:
        return {
            int(part): version for part, version in self._notes()["holders"].items()
        }

    def _path(self, version: int, part: int) -> str:
        return f"{self.folder.path}/version={version}/part={part}"
