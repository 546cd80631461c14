"""Tumbling and sliding windows over the record feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import (
    NUM_MICRO_BATCHES,
    FEED_LATENESS_MS,
    FEED_SLIDE_MS,
    FEED_WINDOW_MS,
)
from slackwater.functions.event_time import MINUTE
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.windows import aggregate_windows, sliding, tumbling
from slackwater.sources.feeds import timed_records
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.builtin import (
    aggregate_chained_windows,
    aggregate_on_close,
    with_closing_time,
)
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns

SLIDING_WINDOWS = sliding(FEED_WINDOW_MS, FEED_SLIDE_MS)

CANDIDATE_LATENESS_MS = (0, 5, 20, 100, 1_000, 60_000)

# HyperLogLog sketches use 2**SKETCH_PRECISION registers, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def publish_closed_windows(run: JobRun) -> DataStreamWriter:
    """Build the query that appends each key's tumbling window when a source watermark closes it."""
    windows = TriggeredWindows(tumbling(FEED_WINDOW_MS), ["rec_key"])
    projection = columns("rec_key", "start_ms", "n", "emit_seq", "watermark_ms")
    feed = run.stream().drop("rec_value", "is_last")
    return TriggeredStream(run, windows, SourceWatermarkPolicy(), projection).writer(
        feed
    )


def tumbling_emit_on_close(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Emit each key's tumbling windows on close, with the source watermark that closed them.

    Returns:
        One row per ``rec_key`` and window ``start_ms``, with the accepted record count ``n`` and
        the watermark's ``emit_seq`` and ``watermark_ms``, both null at the end of input.
    """
    job = StreamJob(
        ARRIVAL_LOG, publish_closed_windows, ignores=["rec_value", "is_last"]
    )
    return job.replay(spark, data_dir, deliveries=deliveries)


def sliding_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per late record and sliding window that dropped it.

    Returns:
        The record's ``seq`` and ``ts_ms``, the window's ``start_ms``, the ``watermark_ms`` at
        arrival, and ``lost_entirely`` (whether all of the record's windows dropped it).
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    late_records = TriggeredWindows(SLIDING_WINDOWS).late_records(
        timed_records(log), SourceWatermarkPolicy().history(log)
    )
    return late_records.select(
        "seq", "ts_ms", "start_ms", "watermark_ms", "lost_entirely"
    )


def sliding_allowed_lateness(
    spark: SparkSession, data_dir: str, lateness_ms: int = FEED_LATENESS_MS
) -> DataFrame:
    """Emit non-keyed sliding windows on close, and again for each late record they accept.

    Returns:
        One row per emission: ``start_ms``, cumulative record count ``n``, ``reason``, the
        ``watermark_ms`` at emission and the ``emit_seq`` of the triggering row.
    """
    windows = TriggeredWindows(
        SLIDING_WINDOWS, trigger=Trigger(lateness_ms=lateness_ms)
    )
    emissions = windows.backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    return emissions.select("start_ms", "n", "reason", "watermark_ms", "emit_seq")


def allowed_lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    candidates_ms: Sequence[int] = CANDIDATE_LATENESS_MS,
) -> DataFrame:
    """Count on-time records, late updates and dropped records for each candidate allowed lateness.

    A record is counted once for each sliding window that contains it.

    Returns:
        One row per ``lateness_ms``: ``n_on_time``, ``n_late`` and ``n_dropped``.
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    watermark = col("met_ms")
    close_time = SLIDING_WINDOWS.last_instant()
    outcomes = [
        struct(
            lit(lateness_ms).cast("bigint").alias("lateness_ms"),
            count_if(watermark < close_time).alias("n_on_time"),
            count_if(
                (watermark >= close_time) & (watermark < close_time + lateness_ms)
            ).alias("n_late"),
            count_if(watermark >= close_time + lateness_ms).alias("n_dropped"),
        )
        for lateness_ms in candidates_ms
    ]
    assigned = SLIDING_WINDOWS.assign(
        SourceWatermarkPolicy().history(log).stamp(timed_records(log))
    )
    return assigned.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def early_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each key's sliding windows early when the watermark reaches a marker.

    A window is emitted again only if it has new records.

    Returns:
        One row per emission: ``rec_key``, ``start_ms``, record count ``n``, ``n_new`` (records not
        previously emitted), ``reason`` and the triggering ``watermark_ms``.
    """
    windows = TriggeredWindows(
        SLIDING_WINDOWS, ["rec_key"], trigger=Trigger(marker=col("is_last"))
    )
    emissions = windows.backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    return emissions.select(
        "rec_key", "start_ms", "n", "n_new", "reason", "watermark_ms"
    )


def publish_active_keys(run: JobRun, size_ms: int) -> DataStreamWriter:
    """Build the query that appends approximate distinct key counts from per-minute HLL sketches."""
    records = run.until_end(_keyed_records(run.stream()))
    minute_sketches = aggregate_on_close(
        with_closing_time(records, tumbling(MINUTE)),
        [],
        count("*").alias("n"),
        hll_sketch_agg("rec_key", SKETCH_PRECISION).alias("sketch"),
    )
    closed_windows = aggregate_chained_windows(
        minute_sketches,
        sliding(size_ms, MINUTE),
        [],
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys"),
    )
    return run.publish(closed_windows.drop("closes_at"))


def sliding_distinct_keys(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 10 * MINUTE,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Estimate the stream's distinct keys over windows of ``size_ms`` that slide every minute.

    Returns:
        One row per window ``start_ms``: ``n`` (records with a key) and the estimate ``n_keys``.
    """
    build_query = partial(publish_active_keys, size_ms=size_ms)
    job = StreamJob(
        ARRIVAL_LOG, build_query, "ts_ms", ignores=["seq", "rec_value", "is_last"]
    )
    return job.replay(spark, data_dir, deliveries=deliveries)


def window_heavy_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 5
) -> DataFrame:
    """Find heavy hitters: keys with at least ``min_percent`` of a minute's records.

    Returns:
        One row per minute ``start_ms`` and heavy-hitter ``rec_key``, with exact record counts for
        the key (``n_key``) and the minute (``n_window``).
    """
    records = _keyed_records(ARRIVAL_LOG.read(spark, data_dir))
    key_counts = aggregate_windows(records, tumbling(MINUTE), ["rec_key"])
    # Use a join because a window function would shuffle all of a minute's keys into one task.
    totals = key_counts.groupBy("start_ms").agg(F.sum("n").alias("n_window"))
    return (
        key_counts.join(totals, "start_ms")
        .filter(col("n") * 100 >= col("n_window") * min_percent)
        .select("start_ms", "rec_key", col("n").alias("n_key"), "n_window")
    )


def _keyed_records(log: DataFrame) -> DataFrame:
    return (
        timed_records(log).filter(col("rec_key").isNotNull()).select("rec_key", "ts_ms")
    )
