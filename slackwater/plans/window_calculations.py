"""Full-window calculations, implemented as user-defined window functions."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, FEED_GAP_MS, KEY_GAP_MS
from slackwater.functions.event_time import MINUTE
from slackwater.operators.watermarks import SourceWatermarkPolicy, MicroBatchDelayPolicy
from slackwater.operators.window_functions import BufferedWindows, WindowFunction
from slackwater.operators.windows import tumbling
from slackwater.plans.early_sessions import build_early_sessions
from slackwater.plans.live_sessions import SESSION_COLUMNS
from slackwater.sources.feeds import timed_records, usable_readings
from slackwater.sources.tables import ARRIVAL_LOG, ROOM_READINGS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream

OUTLIER_DISTANCE_F = 5


def far_from_median(window: tuple, temps: Iterator[tuple]) -> Iterator[tuple]:
    """Yield ``(temperature, median)`` for each outlier relative to the window's lower median."""
    temp_counts = list(temps)
    cumulative_counts = list(accumulate(temp.n for temp in temp_counts))
    median = temp_counts[
        bisect_left(cumulative_counts, (cumulative_counts[-1] + 1) // 2)
    ].temp_f
    for temp in temp_counts:
        if abs(temp.temp_f - median) > OUTLIER_DISTANCE_F:
            yield temp.temp_f, median


def pieces_between_markers(window: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
    """Split a session after each end marker and concatenate the values of each segment."""
    segment_number, values = 1, []
    for record in records:
        values.append(record.rec_value or "")
        if record.is_last:
            yield segment_number, len(values), "".join(values), True
            segment_number, values = segment_number + 1, []
    if values:
        yield segment_number, len(values), "".join(values), False


def overtaken_records(window: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
    """For each out-of-order record, count the earlier arrivals that have a later event time.

    A Fenwick tree counts arrivals by their distance from the session end. This avoids pairwise
    comparisons, and memory use depends on the session's duration rather than its record count.
    """
    tree = Counter()
    duration = window.end_ms - window.start_ms
    for record in records:
        distance = window.end_ms - record.ts_ms
        n_inversions, node = 0, distance - 1
        while node:
            n_inversions += tree[node]
            node &= node - 1
        if n_inversions:
            yield record.seq, n_inversions
        while distance < duration:
            tree[distance] += 1
            distance += distance & -distance


def pacing(window: tuple, records: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a session's largest event-time gap and its number of out-of-order adjacent pairs."""
    max_gap_ms = n_reversed = 0
    for earlier, later in pairwise(records):
        max_gap_ms = max(max_gap_ms, later.ts_ms - earlier.ts_ms)
        n_reversed += later.seq < earlier.seq
    yield max_gap_ms, n_reversed


OUTLIERS = WindowFunction(
    far_from_median, "temp_f double, median_f double", reads=["temp_f"], by_value=True
)
MARKER_SEGMENTS = WindowFunction(
    pieces_between_markers,
    "piece_no bigint, n bigint, payload string, is_complete boolean",
    reads=["ts_ms", "seq", "rec_value", "is_last"],
)
OUT_OF_ORDER_RECORDS = WindowFunction(
    overtaken_records, "seq bigint, n_ahead bigint", reads=["seq", "ts_ms"]
)
PACING = WindowFunction(
    pacing, "longest_step_ms bigint, n_reversed bigint", reads=["ts_ms", "seq"]
)


def room_function_job(function: WindowFunction, window_ms: int = MINUTE) -> StreamJob:
    """Build a job that applies ``function`` to each deduplicated room window when it closes."""
    windows = BufferedWindows(
        tumbling(window_ms), function, ["location"], distinct=True
    )

    def build_writer(run: JobRun) -> DataStreamWriter:
        return TriggeredStream(run, windows, MicroBatchDelayPolicy()).writer(
            usable_readings(run.stream())
        )

    return StreamJob(ROOM_READINGS, build_writer, order="time_ms")


def room_window_function(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Stream the readings and return outliers relative to each room's one-minute median.

    Returns:
        Each outlier's ``seq``, ``location`` and ``temp_f``, with its window's ``start_ms`` and
        ``median_f``.
    """
    outliers = room_function_job(OUTLIERS).replay(
        spark, data_dir, deliveries=deliveries
    )
    return outliers.select("seq", "location", "start_ms", "temp_f", "median_f")


def session_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload of each marker-delimited segment in each key's sessions.

    Returns:
        One row per segment: ``rec_key``, the session's ``start_ms``, ``piece_no``, the record count
        ``n``, the concatenated ``payload``, and ``is_complete`` (true if it ends with a marker).
    """
    records = timed_records(ARRIVAL_LOG.read(spark, data_dir))
    segments = MARKER_SEGMENTS.over_sessions(records, KEY_GAP_MS, ["rec_key"])
    return segments.select(
        "rec_key", "start_ms", "piece_no", "n", "payload", "is_complete"
    )


def unkeyed_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that arrived out of order within their unkeyed session.

    Returns:
        Each out-of-order record's ``seq``, its session's ``start_ms`` and ``end_ms``, and
        ``n_ahead``, the number of earlier arrivals with a later event time.
    """
    records = timed_records(ARRIVAL_LOG.read(spark, data_dir))
    out_of_order = OUT_OF_ORDER_RECORDS.over_sessions(records, FEED_GAP_MS)
    return out_of_order.select("seq", "start_ms", "end_ms", "n_ahead")


def early_session_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap and ordering metrics for each key's sessions at every early and final emission.

    Returns:
        One row per emission: ``rec_key``, ``start_ms``, ``end_ms``, ``n``, ``reason``,
        ``longest_step_ms`` (largest event-time gap between adjacent records) and ``n_reversed``
        (adjacent pairs that arrived out of order).
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    emissions = build_early_sessions(PACING.collected()).backfill(
        log, SourceWatermarkPolicy()
    )
    metrics = PACING.over_emissions(emissions, ["rec_key"])
    return metrics.select(*SESSION_COLUMNS, "reason", "longest_step_ms", "n_reversed")
