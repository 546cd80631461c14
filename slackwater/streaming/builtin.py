"""Fixed-window aggregation using Spark's built-in watermark and state store.

This is the cheapest way to window a stream. Prefer it whenever a watermark that lags the maximum
event time and advances once per micro-batch is sufficient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
    window,
)

from slackwater.operators.windows import FixedWindows
from slackwater.streaming.run import END_OF_INPUT

# Spark's watermark is a timestamp that starts at the epoch. Window closing times are clamped to
# this range, and the end-of-input sentinel is far beyond it.
EARLIEST_CLOSE_MS = 1
LATEST_CLOSE_MS = 8 * 10**15
END_OF_INPUT_MS = 9 * 10**15


def with_closing_time(
    stream: DataFrame, windows: FixedWindows, delay_ms: int = 0
) -> DataFrame:
    """Assign a stream from ``JobRun.until_end`` to windows and watermark it on ``closes_at``.

    A window stays open until the maximum event time is at least ``delay_ms`` past its end. Windows
    are identified by ``start_ms``, and ``closes_at`` only controls state eviction. This preserves
    pre-epoch windows, which Spark would otherwise drop as late. The end-of-input row advances the
    watermark past every window and is itself assigned to a window that never closes.
    """
    clamped = least(
        greatest(windows.last_instant(), lit(EARLIEST_CLOSE_MS)), lit(LATEST_CLOSE_MS)
    )
    closes_at = timestamp_millis(
        when(col(END_OF_INPUT), END_OF_INPUT_MS).otherwise(clamped)
    )
    return (
        windows.assign(stream)
        .withColumn("closes_at", closes_at)
        .drop(END_OF_INPUT)
        .withWatermark("closes_at", f"{windows.size_ms + delay_ms} milliseconds")
    )


def aggregate_on_close(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the output of ``with_closing_time`` by key and window.

    Each result is emitted once, when its window closes, and its state is then evicted. Partial
    aggregation runs before the shuffle, so a hot key shuffles one row per task and window.
    """
    return df.groupBy(*keys, "start_ms", "closes_at").agg(*aggregates)


def aggregate_chained_windows(
    panes: DataFrame, windows: FixedWindows, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up the output of ``aggregate_on_close`` into larger windows.

    The input windows must tile the larger ones exactly. This is also an efficient way to compute
    sliding windows, because each record is aggregated only once, into a tumbling pane.
    """
    size_ms = windows.size_ms
    slide_ms = windows.slide_ms
    if size_ms % slide_ms:
        raise ValueError("the size of a chained window must be a multiple of its slide")
    closes_at = window(
        "closes_at", f"{size_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    # Spark's window may be based on a clamped time, but the true start matches modulo the size.
    offset = pmod("start_ms", lit(size_ms)) - unix_millis("closes_at.start")
    windowed_df = (
        windows.gather(panes, keys)
        .withColumn("closes_at", closes_at)
        .withColumn("start_ms", col("start_ms") - pmod(offset, lit(size_ms)))
    )
    return aggregate_on_close(windowed_df, keys, *aggregates)
