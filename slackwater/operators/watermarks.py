"""Watermarks that advance between rows, rather than once per micro-batch as Spark's own do.

A watermark asserts that no more records will arrive at or before its time. It never decreases and
is global across keys. A *policy* defines how a feed's watermarks are generated. Applying it to a
table or a micro-batch produces a *history*, which supports the two lookups that windows need: the
watermark when a record arrived, and the first watermark to reach a given time. Once each record is
annotated with its arrival watermark, every key and window can be processed independently.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from slackwater.functions.event_time import NO_WATERMARK, floor_to, period_index
from slackwater.functions.measures import maximum, minimum
from slackwater.operators.ordered import RangePartitioner, with_running_aggregates
from slackwater.operators.reuse import (
    collect_if_small,
    register_cleanup,
    checkpoint_to_storage,
)
from slackwater.sources.feeds import is_watermark, timed_records

# About 10 MB, matching Spark's broadcast join threshold. Larger histories use a shuffle for lookups.
MAX_BROADCAST_WATERMARKS = 600_000


class WatermarkHistory(ABC):
    """The watermark's progression over one batch of a feed, from ``since`` to ``latest``."""

    def __init__(self, since: int, max_watermark: int | None):
        self.since = since
        self.latest = since if max_watermark is None else max(since, max_watermark)

    @abstractmethod
    def stamp(self, records: DataFrame) -> DataFrame:
        """Add ``met_ms``, the watermark in effect when each record arrived, or ``NO_WATERMARK``."""

    @abstractmethod
    def release(self, results: DataFrame) -> DataFrame:
        """Add ``emit_seq`` and ``watermark_ms`` of the first watermark to reach each ``due_ms``.

        Both are null if no watermark reached it, in which case the result is emitted at end of input.
        """

    def round_up(self, timestamp: Column) -> Column:
        """Round up without changing which watermark reaches the time, to pre-aggregate markers."""
        return timestamp


class WatermarkPolicy(ABC):
    """Defines how a feed's watermarks are generated."""

    def records(self, feed: DataFrame) -> DataFrame:
        """Return the rows of ``feed`` to assign to windows."""
        return feed

    @abstractmethod
    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        """Build the watermark history of ``feed``, starting from the watermark ``since``."""

    def carried(self, feed: DataFrame) -> DataFrame | None:
        """Return the rows of ``feed`` that the next batch's history needs besides the last watermark."""
        return None


@dataclass(frozen=True)
class SourceWatermarkPolicy(WatermarkPolicy):
    """Uses the producer's watermark rows in an arrival log; records never advance the watermark."""

    def records(self, feed: DataFrame) -> DataFrame:
        return timed_records(feed)

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        candidates = feed.filter(is_watermark()).select(
            "seq", col("ts_ms").alias("watermark_ms")
        )
        return build_watermark_history(candidates, feed, since)


@dataclass(frozen=True)
class PerRecordDelayPolicy(WatermarkPolicy):
    """Advances the watermark after every record, to the max event time minus ``delay_ms + 1``."""

    delay_ms: int = 0

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        candidate = try_subtract("ts_ms", lit(self.delay_ms + 1))
        return build_watermark_history(
            feed.select("seq", candidate.alias("watermark_ms")), feed, since
        )


@dataclass(frozen=True)
class MicroBatchDelayPolicy(WatermarkPolicy):
    """Like ``PerRecordDelayPolicy``, but advances after each micro-batch and needs no arrival order."""

    delay_ms: int = 0

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        max_event_time = _get_max_event_time(feed)
        return _SingleStepHistory(
            since,
            None if max_event_time is None else max_event_time - self.delay_ms - 1,
        )


@dataclass(frozen=True)
class EventTimeBatchDelayPolicy(WatermarkPolicy):
    """Like ``PerRecordDelayPolicy``, but advances only after each event-time batch.

    A batch ends with the record that moves the feed's max event time into a new period of
    ``batch_ms``. The watermark is therefore independent of micro-batch boundaries.
    """

    batch_ms: int
    delay_ms: int = 0

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        period = period_index(col("ts_ms"), self.batch_ms)
        lag_ms = self.delay_ms + 1
        candidate = try_subtract(min_by("ts_ms", "seq"), lit(lag_ms))
        candidates = (
            feed.filter(period > (since + lag_ms) // self.batch_ms)
            .groupBy(period)
            .agg(F.min("seq").alias("seq"), candidate.alias("watermark_ms"))
        )
        return build_watermark_history(candidates, feed, since)


@dataclass(frozen=True)
class PeriodicPolicy(WatermarkPolicy):
    """Advances the watermark to each completed period's max timestamp, for time-ordered feeds."""

    period_ms: int

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        return _PeriodicHistory(since, _get_max_event_time(feed), self.period_ms)


@dataclass(frozen=True)
class EndOfInputPolicy(WatermarkPolicy):
    """Does not advance the watermark until the input ends, so no record is ever late."""

    def history(self, feed: DataFrame, since: int = NO_WATERMARK) -> WatermarkHistory:
        return _SingleStepHistory(since, None)


def build_watermark_history(
    claims: DataFrame, feed: DataFrame, since: int = NO_WATERMARK
) -> WatermarkHistory:
    """Build the history of ``feed`` from the candidates in ``claims`` (``seq``, ``watermark_ms``).

    Candidate watermarks may repeat, decrease or be null; only those above all earlier ones take
    effect. Their number is bounded by the feed's time span in milliseconds, not by its row count,
    so they can usually be broadcast and the records annotated without a shuffle.
    """
    distinct_candidates = (
        claims.filter(col("watermark_ms") > since)
        .groupBy("watermark_ms")
        .agg(F.min("seq").alias("seq"))
    )
    collected = collect_if_small(distinct_candidates, MAX_BROADCAST_WATERMARKS)
    if collected is None:
        return _ShuffledHistory(
            since, checkpoint_to_storage(distinct_candidates, "watermarks"), feed
        )
    return _BroadcastHistory(since, collected, feed.sparkSession)


class _BroadcastHistory(WatermarkHistory):
    """Looks up watermark advances by binary search in two broadcast arrays, without a shuffle."""

    def __init__(self, since: int, claims: pa.Table, spark: SparkSession):
        claims = claims.sort_by([("seq", "ascending"), ("watermark_ms", "descending")])
        watermarks, advance_indices = np.unique(
            np.maximum.accumulate(claims["watermark_ms"].to_numpy()), return_index=True
        )
        super().__init__(since, int(watermarks[-1]) if len(watermarks) else None)
        self._rises = spark.sparkContext.broadcast(
            (claims["seq"].to_numpy()[advance_indices], watermarks)
        )
        register_cleanup(self._rises.destroy)

    def stamp(self, records: DataFrame) -> DataFrame:
        advances, since = self._rises, self.since

        @arrow_udf("bigint")
        def find_watermark_before(seq: pa.Array) -> pa.Array:
            seqs, watermarks = advances.value
            indices = np.searchsorted(seqs, seq.to_numpy()) - 1
            return (
                pa.array(watermarks)
                .take(pa.array(indices, mask=indices < 0))
                .fill_null(since)
            )

        # Marked nondeterministic only to stop Catalyst duplicating the UDF call in downstream filters.
        return records.withColumn(
            "met_ms", find_watermark_before.asNondeterministic()("seq")
        )

    def release(self, results: DataFrame) -> DataFrame:
        advances = self._rises

        @arrow_udf("emit_seq bigint, watermark_ms bigint")
        def find_emit_trigger(due_ms: pa.Array) -> pa.Array:
            seqs, watermarks = advances.value
            indices = np.searchsorted(watermarks, due_ms.to_numpy())
            lookup = pa.StructArray.from_arrays(
                [seqs, watermarks], ["emit_seq", "watermark_ms"]
            )
            return lookup.take(pa.array(indices, mask=indices == len(watermarks)))

        results_with_triggers = results.withColumn("_rise", find_emit_trigger("due_ms"))
        return results_with_triggers.select(*results.columns, "_rise.*")


class _ShuffledHistory(WatermarkHistory):
    """Looks up watermark advances by sorting them together with the rows in range partitions."""

    def __init__(self, since: int, claims: DataFrame, feed: DataFrame):
        super().__init__(since, claims.agg(F.max("watermark_ms")).first()[0])
        self._claims = claims.withColumnRenamed("watermark_ms", "_claim")
        self._feed = feed

    def stamp(self, records: DataFrame) -> DataFrame:
        combined = records.unionByName(self._claims, allowMissingColumns=True)
        partitioner = RangePartitioner(self._feed, "seq")
        return (
            with_running_aggregates(
                combined, "seq", {"met_ms": maximum("_claim")}, ranges=partitioner
            )
            .filter(col("_claim").isNull())
            .select(
                *records.columns, coalesce("met_ms", lit(self.since)).alias("met_ms")
            )
        )

    def release(self, results: DataFrame) -> DataFrame:
        # Sort by descending time, so that candidates at or above a due time strictly precede it.
        emit_trigger = struct(
            col("seq").alias("emit_seq"), col("_claim").alias("watermark_ms")
        )
        candidates = self._claims.select(
            emit_trigger.alias("_claim"), (-1 - col("_claim")).alias("_down")
        )
        combined = results.withColumn("_down", -col("due_ms")).unionByName(
            candidates, allowMissingColumns=True
        )
        partitioner = RangePartitioner(
            self._feed.select((-1 - col("ts_ms")).alias("_down")), "_down"
        )
        return (
            with_running_aggregates(
                combined, "_down", {"_rise": minimum("_claim")}, ranges=partitioner
            )
            .filter(col("_claim").isNull())
            .select(*results.columns, "_rise.*")
        )


class _SingleStepHistory(WatermarkHistory):
    """Stays at ``since`` while the records arrive and advances to ``latest`` after the last one."""

    def stamp(self, records: DataFrame) -> DataFrame:
        return records.withColumn("met_ms", lit(self.since).cast("bigint"))

    def release(self, results: DataFrame) -> DataFrame:
        return _with_emit_watermark(
            results, when(col("due_ms") <= self.latest, self.latest)
        )


class _PeriodicHistory(WatermarkHistory):
    """Advances to the max timestamp of every period, including periods after the last record."""

    def __init__(self, since: int, max_event_time: int | None, period_ms: int):
        super().__init__(
            since,
            (
                None
                if max_event_time is None
                else max_event_time - max_event_time % period_ms - 1
            ),
        )
        self._period_ms = period_ms

    def stamp(self, records: DataFrame) -> DataFrame:
        period_watermark = floor_to(col("ts_ms"), self._period_ms) - 1
        return records.withColumn("met_ms", greatest(period_watermark, lit(self.since)))

    def release(self, results: DataFrame) -> DataFrame:
        return _with_emit_watermark(results, self.round_up(col("due_ms")))

    def round_up(self, timestamp: Column) -> Column:
        return floor_to(timestamp, self._period_ms) + (self._period_ms - 1)


def _with_emit_watermark(results: DataFrame, watermark: Column) -> DataFrame:
    """Add ``watermark_ms`` and a null ``emit_seq``, for a watermark with no source row in the feed."""
    return results.withColumns(
        {"emit_seq": lit(None).cast("bigint"), "watermark_ms": watermark.cast("bigint")}
    )


def _get_max_event_time(feed: DataFrame) -> int | None:
    return feed.agg(F.max("ts_ms")).first()[0]
