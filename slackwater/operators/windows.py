"""Tumbling and sliding windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from slackwater.functions.event_time import floor_to, saturating_add, period_index
from slackwater.functions.measures import Measures, measured, merge_measures, with_count

# Panes are partitioned into blocks of this many window lengths, so few windows span two blocks.
WINDOWS_PER_BLOCK = 16


@dataclass(frozen=True)
class FixedWindows:
    """Fixed-size windows ``[start_ms, start_ms + size_ms)``, one per multiple of ``slide_ms``.

    Bounds are milliseconds rather than timestamps, so any bigint event time maps to a window.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("a window's size and slide must be positive")

    def assign(self, records: DataFrame) -> DataFrame:
        """Return one row per record and containing window, with the window's ``start_ms``."""
        latest_start = floor_to(col("ts_ms"), self.slide_ms)
        if self.size_ms == self.slide_ms:
            return records.withColumn("start_ms", latest_start)
        slide_offsets = sequence(
            lit(0).cast("bigint"), lit(ceil(self.size_ms / self.slide_ms) - 1)
        )
        assigned = (
            records.withColumn("_step", explode(slide_offsets))
            .withColumn("start_ms", latest_start - col("_step") * self.slide_ms)
            .drop("_step")
        )
        if self.size_ms % self.slide_ms:
            assigned = assigned.filter(col("ts_ms") <= self.last_instant())
        return assigned

    def gather(self, panes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition to co-locate adjacent panes if each will be exploded into many windows.

        The copies are then combined by map-side aggregation, which outweighs the extra shuffle.
        """
        if self.size_ms <= 2 * self.slide_ms:
            return panes
        block_index = period_index(col("start_ms"), self.size_ms * WINDOWS_PER_BLOCK)
        return panes.repartition(*keys, block_index)

    def end(self) -> Column:
        """Return the exclusive end of the window that starts at ``start_ms``."""
        return saturating_add(col("start_ms"), self.size_ms)

    def last_instant(self) -> Column:
        """Return the window's last millisecond; a watermark that reaches it closes the window."""
        return saturating_add(col("start_ms"), self.size_ms - 1)


def tumbling(size_ms: int) -> FixedWindows:
    """Create contiguous, non-overlapping windows of ``size_ms``."""
    return FixedWindows(size_ms, size_ms)


def sliding(size_ms: int, slide_ms: int) -> FixedWindows:
    """Create windows of ``size_ms`` that start every ``slide_ms``."""
    return FixedWindows(size_ms, slide_ms)


def aggregate_windows(
    records: DataFrame,
    windows: FixedWindows,
    keys: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Aggregate a table by key and window, returning ``keys``, ``start_ms``, ``n`` and the measures.

    Sliding windows are merged from shared panes, so each record is aggregated only once
    regardless of how many windows contain it.
    """
    measures = with_count(measures)
    panes = tumbling(gcd(windows.size_ms, windows.slide_ms))
    pane_aggregates = (
        panes.assign(records).groupBy(*keys, "start_ms").agg(*measured(measures))
    )
    if panes == windows:
        return pane_aggregates
    return roll_up_windows(pane_aggregates, windows, keys, measures)


def roll_up_windows(
    pane_aggregates: DataFrame,
    windows: FixedWindows,
    keys: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Roll up ``aggregate_windows`` output into larger windows that its windows tile exactly."""
    assigned = windows.assign(
        windows.gather(pane_aggregates, keys).withColumnRenamed("start_ms", "ts_ms")
    )
    return assigned.groupBy(*keys, "start_ms").agg(
        *merge_measures(with_count(measures))
    )
