"""Streaming room temperature aggregations using Spark's built-in watermark and state store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.event_time import MINUTE, SECOND
from slackwater.functions.measures import measured, merge_measures, with_count
from slackwater.functions.temperature import (
    fahrenheit_to_celsius,
    temperature_sum_measures,
)
from slackwater.operators.windows import FixedWindows, sliding, tumbling
from slackwater.plans.room_windows import as_room_averages
from slackwater.sources.feeds import usable_readings
from slackwater.sources.tables import ROOM_READINGS
from slackwater.streaming.builtin import (
    aggregate_chained_windows,
    aggregate_on_close,
    with_closing_time,
)
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun

TEMP_QUANTILES = {"p05_f": 0.05, "p50_f": 0.5, "p95_f": 0.95}
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def publish_delayed_averages(run: JobRun, delay_ms: int) -> DataStreamWriter:
    """Build the query that appends room averages with a watermark delay of ``delay_ms``."""
    return run.publish(
        _aggregate_room_averages(
            _read_windowed_readings(run, tumbling(ROOM_WINDOW_MS), delay_ms)
        )
    )


def room_avg_delayed_watermark(
    spark: SparkSession,
    data_dir: str,
    delay_ms: int = 10 * SECOND,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Compute streaming room averages; readings more than ``delay_ms`` late may be dropped.

    The input is split into ``deliveries`` micro-batches that cover equal ``seq`` ranges, and the
    watermark advances after each one.

    Returns:
        One row per ``location`` and window ``start_ms``, with the count ``n`` of accepted readings
        and their ``avg_temp_c``.
    """
    build_query = partial(publish_delayed_averages, delay_ms=delay_ms)
    job = StreamJob(ROOM_READINGS, build_query, ignores=["seq", "gateway_id"])
    return job.replay(spark, data_dir, deliveries=deliveries)


def publish_deduplicated_averages(run: JobRun) -> DataStreamWriter:
    """Build the query that appends room averages over deduplicated readings.

    Deduplication uses an aggregation, because streaming ``dropDuplicates`` would first shuffle all
    duplicates of a reading to one task.
    """
    windows = tumbling(ROOM_WINDOW_MS)
    dedup_keys = ["gateway_id", "location", "temp_f", "ts_ms"]
    deduplicated = aggregate_on_close(
        _read_windowed_readings(run, windows), dedup_keys, count("*").alias("n_copies")
    )
    averages = aggregate_chained_windows(
        deduplicated, windows, ["location"], count("*").alias("n"), _avg_temp_c()
    )
    return run.publish(averages.drop("closes_at"))


def room_avg_deduplicated(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Compute room averages, deduplicating readings that a gateway delivers more than once.

    Deduplication state is evicted when a window closes, since later duplicates are dropped anyway.

    Returns:
        One row per ``location`` and window ``start_ms``, with the count ``n`` of distinct readings
        (ignoring ``seq``) and their ``avg_temp_c``.
    """
    job = _build_time_ordered_job(publish_deduplicated_averages)
    return job.replay(spark, data_dir, deliveries=deliveries)


def publish_moving_averages(run: JobRun, size_ms: int) -> DataStreamWriter:
    """Build the query that appends moving averages, merged from shared tumbling-window panes."""
    keys = ["location"]
    measures = with_count(temperature_sum_measures())
    readings = _read_windowed_readings(run, tumbling(ROOM_WINDOW_MS))
    panes = aggregate_on_close(readings, keys, *measured(measures))
    sliding_totals = aggregate_chained_windows(
        panes, sliding(size_ms, ROOM_WINDOW_MS), keys, *merge_measures(measures)
    )
    return run.publish(as_room_averages(sliding_totals))


def room_sliding_avg(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 30 * SECOND,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Compute each room's moving average over ``size_ms`` windows that slide by ``ROOM_WINDOW_MS``.

    Returns:
        One row per ``location`` and window ``start_ms``, with the reading count ``n`` and
        ``avg_temp_c``.
    """
    build_query = partial(publish_moving_averages, size_ms=size_ms)
    return _build_time_ordered_job(build_query).replay(
        spark, data_dir, deliveries=deliveries
    )


def publish_minute_summaries(run: JobRun) -> DataStreamWriter:
    """Build the query that appends one-minute rollups of the room averages."""
    readings = _read_windowed_readings(run, tumbling(ROOM_WINDOW_MS))
    averages = aggregate_on_close(readings, ["location"], _avg_temp_c())
    minute_stats = aggregate_chained_windows(
        averages,
        tumbling(MINUTE),
        ["location"],
        count("*").alias("n_windows"),
        avg("avg_temp_c").alias("mean_c"),
        F.min("avg_temp_c").alias("min_c"),
        F.max("avg_temp_c").alias("max_c"),
    )
    return run.publish(minute_stats.drop("closes_at"))


def room_avg_chained(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Summarize each room's averages per minute using two chained window aggregations.

    Returns:
        One row per ``location`` and minute ``start_ms``, with the number of averages ``n_windows``
        and their unweighted ``mean_c``, ``min_c`` and ``max_c``.
    """
    job = _build_time_ordered_job(publish_minute_summaries)
    return job.replay(spark, data_dir, deliveries=deliveries)


def publish_temp_quantiles(run: JobRun) -> DataStreamWriter:
    """Build the query that appends approximate temperature quantiles per minute."""
    approx_quantiles = percentile_approx(
        "temp_f", list(TEMP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    minute_stats = aggregate_on_close(
        _read_windowed_readings(run, tumbling(MINUTE)),
        [],
        count("*").alias("n"),
        approx_quantiles.alias("quantiles"),
    )
    quantile_cols = (
        col("quantiles")[i].alias(name) for i, name in enumerate(TEMP_QUANTILES)
    )
    return run.publish(minute_stats.select("start_ms", "n", *quantile_cols))


def window_temp_quantiles(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Estimate per-minute temperature quantiles across all rooms using a bounded-size sketch.

    Returns:
        One row per minute ``start_ms``, with the reading count ``n`` and the Fahrenheit quantiles
        ``p05_f``, ``p50_f`` and ``p95_f``.
    """
    job = _build_time_ordered_job(publish_temp_quantiles)
    return job.replay(spark, data_dir, deliveries=deliveries)


def _build_time_ordered_job(
    build_query: Callable[[JobRun], DataStreamWriter],
) -> StreamJob:
    return StreamJob(ROOM_READINGS, build_query, order="time_ms", ignores=["seq"])


def _read_windowed_readings(
    run: JobRun, windows: FixedWindows, delay_ms: int = 0
) -> DataFrame:
    return with_closing_time(
        run.until_end(usable_readings(run.stream())), windows, delay_ms
    )


def _avg_temp_c() -> Column:
    return fahrenheit_to_celsius(avg("temp_f")).alias("avg_temp_c")


def _aggregate_room_averages(readings: DataFrame) -> DataFrame:
    averages = aggregate_on_close(
        readings, ["location"], count("*").alias("n"), _avg_temp_c()
    )
    return averages.drop("closes_at")
