"""Streaming jobs and their three run modes: long-running, available-now and table replay."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slackwater.defaults import NUM_MICRO_BATCHES
from slackwater.sinks.append import FolderSink
from slackwater.sinks.folders import Folder, create_scratch_folder, temporary_folder
from slackwater.sources.tables import Table
from slackwater.streaming.run import JobRun

# Above this many batches, shuffle before writing. Otherwise each task might write a file per batch.
MAX_UNSHUFFLED_BATCHES = 8


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition, independent of its storage locations and run mode.

    Attributes:
        table: The raw input table.
        define: Builds the job's query for a run, without starting it.
        order: The column, or a function returning the expression, that orders rows in a replay.
            Defaults to arrival order; use event time to avoid late rows. None for a job that
            processes each row independently.
        ignores: Input columns that the job never reads, which a replay does not need to copy.
    """

    table: Table
    define: Callable[[JobRun], DataStreamWriter]
    order: str | Callable[[], Column] | None = "seq"
    ignores: Sequence[str] = ()

    def follow(self, run: JobRun) -> StreamingQuery:
        """Start or resume the job, processing files as they arrive until it is stopped."""
        return self.define(run).start()

    def drain(self, run: JobRun, finish: bool = False) -> None:
        """Process all available input and stop, leaving windows open unless ``finish`` is set."""
        if finish:
            if run.max_batch_bytes:
                # Drain first so the end-of-input signal is not read ahead of pending files.
                self.drain(run)
            run.end_input()
        with _stop_on_exit(
            self.define(run).trigger(availableNow=True).start()
        ) as query:
            query.awaitTermination()

    def replay_into(
        self,
        source: Folder,
        output: Folder | None,
        quarantine: Folder | None = None,
        *,
        deliveries: int = NUM_MICRO_BATCHES,
        finish: bool = True,
        restart: bool = False,
    ) -> None:
        """Stream a stored table through the job, split into ``deliveries`` micro-batches.

        With ``restart``, the job stops and resumes from its checkpoint between batches. If there
        is no ordering to preserve, the table is read in place.
        """
        spark, schema = source.spark, self.table.schema
        with temporary_folder(spark, "replay") as tmp:
            if deliveries <= 1 or self.order is None:
                self.drain(
                    JobRun(source, schema, tmp / "checkpoint", output, quarantine),
                    finish,
                )
                return
            landing = (tmp / "inbox").create()
            staging = tmp / "waiting"
            run = JobRun(
                landing, schema, tmp / "checkpoint", output, quarantine, backlog=source
            )
            staging.write(
                self._cut(run.stored(), deliveries).drop(*self.ignores), ["delivery"]
            )
            if not staging.numbered("delivery"):
                # Stage one batch even for an empty table, so that the job writes an empty result.
                (staging / "delivery=0").write(run.stored())
            *earlier_batches, last_batch = staging.numbered("delivery")

            def deliver_batch(number: int) -> None:
                (staging / f"delivery={number}").move_to(landing / f"delivery-{number}")

            with self._catching_up(run, restart) as process_available:
                with run.ending_input() if finish else nullcontext():
                    for number in earlier_batches:
                        deliver_batch(number)
                        process_available()
                    deliver_batch(last_batch)
                process_available()

    def replay(
        self, spark: SparkSession, data_dir: str, **options: int | bool
    ) -> DataFrame:
        """Run ``replay_into`` on the job's table in ``data_dir`` and return the output."""
        results_dir = create_scratch_folder(spark, "results")
        source = Folder(spark, self.table.path(data_dir))
        self.replay_into(
            source, results_dir / "output", results_dir / "quarantine", **options
        )
        return FolderSink(results_dir / "output").read()

    @contextmanager
    def _catching_up(self, run: JobRun, restart: bool) -> Iterator[Callable[[], None]]:
        """Yield a function that blocks until the job has processed all available input."""
        if restart:
            yield lambda: self.drain(run)
            return
        with _stop_on_exit(self.follow(run)) as query:
            yield query.processAllAvailable

    def _cut(self, df: DataFrame, deliveries: int) -> DataFrame:
        """Assign each row a ``delivery`` batch number. Ties share a batch and nulls come first.

        Batch boundaries in arrival order can determine which rows are late, so they are exact:
        equal-width ranges between the minimum and maximum ``seq``. For other orderings, boundaries
        do not affect results, so approximate quantiles are used to balance batch sizes.
        """
        order = col(self.order) if isinstance(self.order, str) else self.order()
        split_indices = range(1, deliveries)
        if self.order == "seq":
            low, high = (
                bound or 0 for bound in df.agg(F.min(order), F.max(order)).first()
            )
            boundaries = [low + (high - low) * i // deliveries for i in split_indices]
        else:
            quantiles = percentile_approx(
                order, [i / deliveries for i in split_indices], 1000
            )
            boundaries = df.agg(quantiles).first()[0] or []
        batched = df.withColumn("delivery", _count_boundaries_below(order, boundaries))
        return (
            batched.hint("rebalance", "delivery")
            if deliveries > MAX_UNSHUFFLED_BATCHES
            else batched
        )


def _count_boundaries_below(
    value: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` below ``value``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper = _count_boundaries_below(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(value > boundaries[mid], upper).otherwise(
        _count_boundaries_below(value, boundaries[:mid], offset)
    )


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
