"""State snapshots passed between micro-batches, stored as Parquet in the job's checkpoint."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slackwater.functions.event_time import NO_WATERMARK
from slackwater.sinks.append import BACKFILL_BATCH
from slackwater.sinks.folders import Folder
from slackwater.sources.loads import AppliedRanges

STATE_TABLES = ("held", "carried")


class StateSnapshot(NamedTuple):
    """The state of a job after a micro-batch.

    Attributes:
        watermark: The watermark at the end of the batch.
        applied: The ranges already processed, used for deduplication.
        held: The state of windows that are still open.
        carried: Rows that the watermark policy needs in the next batch.
    """

    watermark: int = NO_WATERMARK
    applied: AppliedRanges = ()
    held: DataFrame | None = None
    carried: DataFrame | None = None


class SnapshotStore:
    """Stores a job's state snapshots, one folder per batch."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: dict[int, Folder] = {}

    def exist(self) -> bool:
        """Return whether any snapshot has been saved."""
        return bool(self.folder.numbered("batch"))

    def load(self, batch_id: int) -> StateSnapshot:
        """Load the snapshot for ``batch_id``. A job without a backfill starts with empty state."""
        folder = self.folder / f"batch={batch_id}"
        if batch_id == BACKFILL_BATCH and not folder.exists():
            return StateSnapshot()
        metadata = folder.notes()
        reader = folder.spark.read
        tables = {
            name: reader.schema(StructType.fromJson(schema)).parquet(
                (folder / name).path
            )
            for name, schema in metadata["schemas"].items()
        }
        return StateSnapshot(metadata["watermark"], metadata["applied"], **tables)

    def save(self, batch_id: int, snapshot: StateSnapshot) -> None:
        """Save the snapshot for ``batch_id`` and prune this run's snapshots that no retry needs."""
        folder = self.folder / f"batch={batch_id}"
        if not folder.exists():
            metadata = {
                "watermark": snapshot.watermark,
                "applied": snapshot.applied,
                "schemas": {},
            }
            with folder.drafting() as staging:
                for name in STATE_TABLES:
                    if (table := getattr(snapshot, name)) is not None:
                        (staging / name).write(table)
                        metadata["schemas"][name] = table.schema.jsonValue()
                staging.write_notes(metadata)
            self._written[batch_id] = folder
        if expired := self._written.pop(batch_id - 2, None):
            expired.discard()

    def superseded(self) -> list[str]:
        """List obsolete snapshot paths from earlier processes, for a retention policy to delete."""
        return [
            f"{self.folder.path}/batch={batch}"
            for batch in self.folder.numbered("batch")[:-2]
        ]
