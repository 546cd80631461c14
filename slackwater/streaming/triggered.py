"""Streaming window operators with a watermark that can advance between rows.

Spark's built-in watermark advances once per micro-batch, so results would depend on batch
boundaries. Its state store also assigns each key to one task, so a hot key or an unkeyed stream
cannot be parallelized. Here each micro-batch runs the same distributed plan as a backfill, and open
window state is passed to the next batch as a small Parquet table in the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from slackwater.functions.event_time import MAX_TIMESTAMP_MS
from slackwater.operators.reuse import cached, releasing
from slackwater.operators.triggers import StepResult, WindowOperator
from slackwater.operators.watermarks import WatermarkPolicy
from slackwater.sinks.append import BACKFILL_BATCH, Sink
from slackwater.sources.loads import deduplicate_load
from slackwater.streaming.handovers import StateSnapshot
from slackwater.streaming.run import END_OF_INPUT, JobRun


def columns(*names: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that selects the given columns from the emitted results."""
    return lambda df: df.select(*names)


class TriggeredStream:
    """Runs a window operator over a stream whose micro-batches are in arrival order.

    Batch n reads only the state snapshot of batch n - 1 and writes under its own batch ID. A retry
    after any failure therefore produces the same rows, and a folder sink writes them exactly once.

    Args:
        run: The job run, which provides the checkpoint location.
        operator: The window operator, which defines the windows and their trigger.
        watermarks: The policy that generates watermarks.
        format_output: Transforms emitted results into output rows.
        sink: Destination for the output rows. Defaults to the run's sink.
        once_per_seq: Deduplicate rows by ``seq``, within and across micro-batches. When enabled,
            an out-of-order micro-batch raises an error.
    """

    def __init__(
        self,
        run: JobRun,
        operator: WindowOperator,
        watermarks: WatermarkPolicy,
        format_output: Callable[[DataFrame], DataFrame] = columns("*"),
        *,
        sink: Sink | None = None,
        once_per_seq: bool = False,
    ):
        self.run = run
        self.operator = operator
        self.watermarks = watermarks
        self.present = format_output
        self.sink = sink or run.sink
        self.once_per_seq = once_per_seq
        self.handovers = run.handovers

    def writer(
        self,
        stream: DataFrame,
        admit: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that applies the operator to ``stream``.

        ``admit`` preprocesses each micro-batch and returns the operator's input, which lets a job
        validate rows and write a side output from the same query.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            is_last = self.run.ends_with(batch)
            input_df = batch.filter(~col(END_OF_INPUT)).drop(END_OF_INPUT)
            if admit is None:
                self._process(input_df, batch_id, is_last)
                return
            with cached(input_df):
                self._process(admit(input_df, batch_id), batch_id, is_last)

        return self.run.each_batch(self.run.until_end(stream), process_batch)

    @releasing()
    def backfill(self, df: DataFrame, until: int) -> None:
        """Write historical results up to watermark ``until`` and save the state for the stream."""
        if not self.handovers.exist():
            records = self.watermarks.records(df)
            history = self.watermarks.history(df)
            step = self.operator.advance(records, history, until)
            self._commit(BACKFILL_BATCH, step, StateSnapshot(until))

    @releasing()
    def _process(self, df: DataFrame, batch_id: int, is_last: bool) -> None:
        watermark, applied_ranges, window_state, carryover_df = self.handovers.load(
            batch_id - 1
        )
        if self.once_per_seq:
            df, applied_ranges = deduplicate_load(df, applied_ranges)
        records = self.watermarks.records(df.distinct() if self.once_per_seq else df)
        if carryover_df is not None:
            df = df.unionByName(carryover_df, allowMissingColumns=True)

        history = self.watermarks.history(df, watermark)
        until = MAX_TIMESTAMP_MS if is_last else history.latest
        step = self.operator.advance(records, history, until, window_state)
        carryover_df = None if is_last else self.watermarks.carried(df)
        self._commit(
            batch_id, step, StateSnapshot(until, applied_ranges, carried=carryover_df)
        )

    def _commit(self, batch_id: int, step: StepResult, snapshot: StateSnapshot) -> None:
        if snapshot.watermark == MAX_TIMESTAMP_MS:
            self.sink(self.present(step.emitted), batch_id)
            self.handovers.save(batch_id, snapshot)
            return
        with cached(step.shared):
            self.sink(self.present(step.emitted), batch_id)
            self.handovers.save(batch_id, snapshot._replace(held=step.held))
