"""Early, on-time and late room averages under a watermark that advances between readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, when
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.event_time import MINUTE, SECOND
from slackwater.functions.temperature import (
    fahrenheit_to_celsius,
    finite_temperature_measures,
    mean_celsius,
    temperature_sum_measures,
)
from slackwater.operators.producers import compute_min_producer_watermark
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import LATE, Trigger
from slackwater.operators.watermarks import (
    PerRecordDelayPolicy,
    build_watermark_history,
)
from slackwater.operators.windows import tumbling
from slackwater.plans.room_windows import as_room_averages
from slackwater.sources.feeds import timed_readings, usable_readings
from slackwater.sources.tables import GATEWAY_WATERMARKS, ROOM_READINGS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def publish_zero_lag_averages(run: JobRun) -> DataStreamWriter:
    """Build the query that appends a room window as soon as any reading's event time passes it."""

    def format_output(emissions: DataFrame) -> DataFrame:
        average = mean_celsius(count="n_temps").alias("avg_temp_c")
        return emissions.select("location", "start_ms", "n", average)

    windows = TriggeredWindows(
        tumbling(ROOM_WINDOW_MS), ["location"], finite_temperature_measures()
    )
    stream = TriggeredStream(run, windows, PerRecordDelayPolicy(), format_output)
    return stream.writer(timed_readings(run.stream()))


def room_avg_zero_lag(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Compute room averages with a zero-lag watermark, dropping readings for closed windows.

    The first reading past a window closes it. As in a live stream, there is no end-of-input flush,
    so the latest window is not emitted.

    Returns:
        One row per ``location`` and window ``start_ms``, with the count ``n`` of accepted rows
        (including invalid temperatures) and the ``avg_temp_c`` of the valid temperatures.
    """
    job = StreamJob(ROOM_READINGS, publish_zero_lag_averages, ignores=["gateway_id"])
    return job.replay(spark, data_dir, deliveries=deliveries, finish=False)


def publish_corrected_averages(run: JobRun, lateness_ms: int) -> DataStreamWriter:
    """Build the query that appends room averages and corrections and evicts expired window state."""

    def format_output(emissions: DataFrame) -> DataFrame:
        late_seq = when(col("reason") == LATE, col("emit_seq"))
        return as_room_averages(
            emissions.withColumn("late_seq", late_seq), "reason", "late_seq"
        )

    windows = _build_room_windows(ROOM_WINDOW_MS, Trigger(lateness_ms=lateness_ms))
    stream = TriggeredStream(
        run, windows, PerRecordDelayPolicy(), format_output, once_per_seq=True
    )
    return stream.writer(usable_readings(run.stream()).drop("gateway_id"))


def room_avg_allowed_lateness(
    spark: SparkSession,
    data_dir: str,
    lateness_ms: int = 30 * SECOND,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Emit on-time room averages, then a correction for each reading up to ``lateness_ms`` late.

    Returns:
        One row per emission: ``location``, ``start_ms``, the running count ``n``, ``avg_temp_c``,
        the ``reason`` and, for a correction, the late reading's ``seq`` as ``late_seq``.
    """
    build_query = partial(publish_corrected_averages, lateness_ms=lateness_ms)
    job = StreamJob(ROOM_READINGS, build_query, ignores=["gateway_id"])
    return job.replay(spark, data_dir, deliveries=deliveries)


def room_overheat_early(
    spark: SparkSession, data_dir: str, marker: str = "temp_f >= 90"
) -> DataFrame:
    """Emit a room's one-minute average early when a reading matches the ``marker`` predicate.

    The window is emitted again if more readings arrive. Uses a zero-lag watermark.

    Returns:
        One row per emission: ``location``, ``start_ms``, the reading count ``n``, the count
        ``n_new`` of readings not previously emitted, ``avg_temp_c`` and the ``reason``.
    """
    readings = usable_readings(ROOM_READINGS.read(spark, data_dir)).drop("gateway_id")
    windows = _build_room_windows(MINUTE, Trigger(marker=expr(marker)))
    emissions = windows.advance(
        readings.distinct(), PerRecordDelayPolicy().history(readings)
    ).emitted
    average = mean_celsius().alias("avg_temp_c")
    return emissions.select("location", "start_ms", "n", "n_new", average, "reason")


def room_avg_gateway_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute room averages, closing windows on the minimum watermark across all gateways.

    Returns:
        One row per ``location`` and window ``start_ms``, with the count ``n`` of readings that
        arrived before the window closed and their ``avg_temp_c``.
    """
    return as_room_averages(
        _aggregate_with_gateway_watermarks(spark, data_dir, max_lag_ms=None)
    )


def room_avg_lagging_gateways(
    spark: SparkSession, data_dir: str, max_lag_ms: int = MINUTE
) -> DataFrame:
    """Compute room averages, capping the watermark lag from a stalled gateway at ``max_lag_ms``.

    Returns:
        The columns of ``room_avg_gateway_watermarks`` plus ``close_seq``, the ``seq`` that closed
        the window, or null if it stayed open until the end of input.
    """
    emissions = _aggregate_with_gateway_watermarks(spark, data_dir, max_lag_ms)
    return as_room_averages(
        emissions.withColumnRenamed("emit_seq", "close_seq"), "close_seq"
    )


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and final results for windows where a zero-lag watermark drops late readings.

    Returns:
        One row per ``location`` and window ``start_ms`` with at least one dropped reading: the
        counts ``n_live`` and ``n_final``, and the averages ``live_c`` and ``final_c``.
    """
    readings = usable_readings(ROOM_READINGS.read(spark, data_dir))
    windows = tumbling(ROOM_WINDOW_MS)
    is_on_time = col("met_ms") < windows.last_instant()
    return (
        windows.assign(PerRecordDelayPolicy().history(readings).stamp(readings))
        .groupBy("location", "start_ms")
        .agg(
            count_if(is_on_time).alias("n_live"),
            count("*").alias("n_final"),
            fahrenheit_to_celsius(avg(when(is_on_time, col("temp_f")))).alias("live_c"),
            fahrenheit_to_celsius(avg("temp_f")).alias("final_c"),
        )
        .filter(col("n_live") < col("n_final"))
    )


def _build_room_windows(size_ms: int, trigger: Trigger) -> TriggeredWindows:
    return TriggeredWindows(
        tumbling(size_ms), ["location"], temperature_sum_measures(), trigger
    )


def _aggregate_with_gateway_watermarks(
    spark: SparkSession, data_dir: str, max_lag_ms: int | None
) -> DataFrame:
    readings = usable_readings(ROOM_READINGS.read(spark, data_dir))
    watermarks = compute_min_producer_watermark(
        GATEWAY_WATERMARKS.read(spark, data_dir), "gateway_id", max_lag_ms
    )
    history = build_watermark_history(watermarks, readings)
    return (
        _build_room_windows(ROOM_WINDOW_MS, Trigger())
        .advance(readings, history)
        .emitted
    )
