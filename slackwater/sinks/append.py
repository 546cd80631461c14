"""Append-only sinks for use with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from slackwater.sinks.folders import Folder

Sink = Callable[[DataFrame, int], None]

# Batch ID for the backfill rows that a job writes before its first micro-batch.
BACKFILL_BATCH = -1


def console_sink(rows: DataFrame, batch_id: int) -> None:
    """Print every row as a tab-separated line. A retried batch is printed again."""
    cells = (
        coalesce(col(f"`{name}`").cast("string"), lit("NULL")) for name in rows.columns
    )
    for (line,) in rows.select(concat_ws("\t", *cells)).toLocalIterator():
        print(line, flush=True)


class FolderSink:
    """Appends each batch exactly once, as the Parquet subfolder ``batch=<number>``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        target = self.folder / f"batch={batch_id}"
        if target.exists():
            # A retried batch must still be computed, or Spark would not commit its state.
            rows.write.format("noop").mode("append").save()
            return
        with target.drafting() as staging:
            staging.write(rows)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.folder.spark.read.parquet(self.folder.path).drop("batch")
