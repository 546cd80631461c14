"""Source, sink and checkpoint configuration for a streaming job."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from slackwater.sinks.append import FolderSink, Sink, console_sink
from slackwater.sinks.folders import Folder
from slackwater.streaming.handovers import SnapshotStore

END_OF_INPUT = "end_of_input"


@dataclass(frozen=True)
class JobRun:
    """A single deployment of a job. Restarting with the same folders resumes from the checkpoint.

    Attributes:
        source: A Parquet file, or a landing folder for Parquet files.
        schema: The declared schema of the source files.
        checkpoint: Location of the job's progress and open window state.
        output: Where results are appended. If None, they are printed to the console.
        quarantine: Where rejected rows are appended. If None, they are printed to the console.
        backlog: The stored table being replayed into ``source``, if any.
        max_batch_bytes: Micro-batch size limit; the oldest pending files are read first. If None,
            a batch reads all pending files, which is required when one delivery spans many files.
    """

    source: Folder
    schema: str
    checkpoint: Folder
    output: Folder | None = None
    quarantine: Folder | None = None
    backlog: Folder | None = None
    max_batch_bytes: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.source.spark

    @property
    def sink(self) -> Sink:
        """The sink for the job's results."""
        return FolderSink(self.output) if self.output else console_sink

    @property
    def quarantine_sink(self) -> Sink:
        """The sink for rejected input rows."""
        return FolderSink(self.quarantine) if self.quarantine else console_sink

    @cached_property
    def handovers(self) -> SnapshotStore:
        """The state snapshot store, cached so that pruning works across restarts of this run."""
        return SnapshotStore(self.checkpoint / "handovers")

    def stream(self) -> DataFrame:
        """Read the input as a streaming DataFrame."""
        path = self.source.path
        if self.source.is_file():
            # The streaming file source only accepts a single file as a glob pattern.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(self.schema)
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(path, recursiveFileLookup=True)

    def stored(self) -> DataFrame:
        """Read the existing input as a batch DataFrame."""
        path = (self.backlog or self.source).path
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )

    def until_end(self, stream: DataFrame) -> DataFrame:
        """Add an ``end_of_input`` flag, true only on a sentinel row emitted when the input ends."""
        signal_df = self.spark.readStream.text(
            self._signals().path, recursiveFileLookup=True
        )
        sentinel_df = signal_df.select(lit(True).alias(END_OF_INPUT))
        records_df = stream.withColumn(END_OF_INPUT, lit(False))
        # Sources are polled in this order, so the batch with the signal misses no earlier files.
        return sentinel_df.unionByName(records_df, allowMissingColumns=True)

    def ends_with(self, batch: DataFrame) -> bool:
        """Return whether an ``until_end`` batch is the last. Its sentinel row is scanned first."""
        return self._has_ended() and batch.filter(END_OF_INPUT).first() is not None

    def end_input(self) -> None:
        """Signal end of input, so that the next micro-batch closes all windows."""
        if not self._has_ended():
            with self.ending_input():
                pass

    @contextmanager
    def ending_input(self) -> Iterator[None]:
        """Stage the end-of-input signal and commit it when the block exits.

        Staging it up front lets the signal share a micro-batch with the block's last file.
        """
        with (self._signals() / END_OF_INPUT).drafting() as staging:
            staging.write_text("signal.txt", END_OF_INPUT)
            yield

    def each_batch(self, stream: DataFrame, batch_handler: Sink) -> DataStreamWriter:
        """Build a checkpointed writer that calls ``batch_handler`` on each micro-batch."""
        query_checkpoint = self.checkpoint / "query"
        if not query_checkpoint.exists():
            self._check_unused()
        writer = stream.writeStream.outputMode("append").foreachBatch(batch_handler)
        return writer.option("checkpointLocation", query_checkpoint.path)

    def publish(self, results: DataFrame) -> DataStreamWriter:
        """Build a checkpointed writer that appends ``results`` to the job's sink."""
        return self.each_batch(results, self.sink)

    def _check_unused(self) -> None:
        """Reject outputs used by another query, as new batch IDs start at 0 and would collide."""
        for folder in (self.output, self.quarantine):
            if folder and any(batch_id >= 0 for batch_id in folder.numbered("batch")):
                raise FileExistsError(
                    f"{folder.path} holds the batches of another checkpoint"
                )

    def _signals(self) -> Folder:
        return (self.checkpoint / "signals").create()

    def _has_ended(self) -> bool:
        return (self._signals() / END_OF_INPUT).exists()
