"""Batch room temperature aggregations over stored readings, including late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number

from slackwater.defaults import ROOM_WINDOW_MS
from slackwater.functions.event_time import SECOND
from slackwater.functions.measures import maximum, total
from slackwater.functions.temperature import (
    finite_temperature_measures,
    mean_celsius,
    temperature_sum_measures,
)
from slackwater.operators.series import fill_gaps, smooth_exponentially
from slackwater.operators.sessions import sessionize
from slackwater.operators.windows import (
    FixedWindows,
    aggregate_windows,
    sliding,
    tumbling,
)
from slackwater.sources.feeds import timed_readings, usable_readings
from slackwater.sources.tables import ROOM_READINGS

ROOM_WINDOWS = tumbling(ROOM_WINDOW_MS)


def compute_room_averages(
    readings: DataFrame, windows: FixedWindows = ROOM_WINDOWS
) -> DataFrame:
    """Aggregate raw readings into ``n`` and ``avg_temp_c`` per ``location`` and window ``start_ms``."""
    valid_readings = usable_readings(readings)
    return as_room_averages(
        aggregate_windows(
            valid_readings, windows, ["location"], temperature_sum_measures()
        )
    )


def as_room_averages(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert ``temperature_sum_measures`` window totals to averages, followed by ``extra_cols``."""
    return totals.select(
        "location", "start_ms", "n", mean_celsius().alias("avg_temp_c"), *extra_cols
    )


def feed_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the whole sensor feed per window; invalid temperatures count only toward ``n_rows``.

    Returns:
        One row per window ``start_ms``: ``n_rows``, the count ``n_temps`` of finite temperatures,
        and their ``sum_temp_f`` and ``avg_temp_c``.
    """
    readings = timed_readings(ROOM_READINGS.read(spark, data_dir))
    totals = aggregate_windows(
        readings, ROOM_WINDOWS, measures=finite_temperature_measures()
    )
    average = mean_celsius(count="n_temps")
    return totals.withColumnRenamed("n", "n_rows").withColumn("avg_temp_c", average)


def room_sliding_backfill(
    spark: SparkSession, data_dir: str, size_ms: int = 30 * SECOND
) -> DataFrame:
    """Backfill each room's moving average over ``size_ms`` windows from stored readings.

    Returns:
        The same rows as the streaming job ``room_sliding_avg``.
    """
    return compute_room_averages(
        ROOM_READINGS.read(spark, data_dir), sliding(size_ms, ROOM_WINDOW_MS)
    )


def hottest_rooms_per_window(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the top ``places`` rooms per window by average temperature, excluding null locations.

    Averages are rounded to six decimals and ties are broken by name, so floating-point summation
    order cannot change a ranking. Each task keeps only its local top N rows before the shuffle.

    Returns:
        One row per window ``start_ms`` and ``place``, with the ``location`` and its ``avg_temp_c``.
    """
    readings = ROOM_READINGS.read(spark, data_dir).filter(col("location").isNotNull())
    rank_window = Window.partitionBy("start_ms").orderBy(
        F.round("avg_temp_c", 6).desc(), "location"
    )
    return (
        compute_room_averages(readings)
        .select(
            "start_ms",
            row_number().over(rank_window).alias("place"),
            "location",
            "avg_temp_c",
        )
        .filter(col("place") <= places)
    )


def room_reporting_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = 5 * SECOND
) -> DataFrame:
    """Sessionize each room's readings and compute each session's average and preceding gap.

    Returns:
        One row per session: ``location``, ``start_ms``, ``end_ms``, ``n``, ``avg_temp_c`` and
        ``silence_ms``, the time since the previous reading (null for a room's first session).
    """
    readings = usable_readings(ROOM_READINGS.read(spark, data_dir))
    sessions = sessionize(readings, gap_ms, ["location"], temperature_sum_measures())
    prev_reading_ms = (
        lag("end_ms").over(Window.partitionBy("location").orderBy("start_ms")) - gap_ms
    )
    return sessions.select(
        "location",
        "start_ms",
        "end_ms",
        "n",
        mean_celsius().alias("avg_temp_c"),
        (col("start_ms") - prev_reading_ms).alias("silence_ms"),
    )


def room_hot_episodes(
    spark: SparkSession, data_dir: str, above_c: float = 30
) -> DataFrame:
    """Group consecutive windows in which a room's average exceeds ``above_c`` into episodes.

    Returns:
        One row per episode: ``location``, ``start_ms``, ``end_ms``, the reading count ``n`` and the
        highest window average, ``peak_c``.
    """
    averages = compute_room_averages(ROOM_READINGS.read(spark, data_dir))
    hot_windows = averages.filter(col("avg_temp_c") > above_c).withColumnRenamed(
        "start_ms", "ts_ms"
    )
    measures = {"n": total("n"), "peak_c": maximum("avg_temp_c")}
    return sessionize(hot_windows, ROOM_WINDOW_MS, ["location"], measures)


def room_window_gap_fill(
    spark: SparkSession, data_dir: str, max_missing: int = 20
) -> DataFrame:
    """Forward-fill room averages over gaps of up to ``max_missing`` windows, skipping longer gaps.

    Returns:
        One row per ``location`` and window ``start_ms``, with ``n``, which is 0 for a filled
        window, and ``avg_temp_c``.
    """
    averages = compute_room_averages(ROOM_READINGS.read(spark, data_dir))
    return fill_gaps(averages, ["location"], ROOM_WINDOW_MS, max_missing)


def room_temp_smoothing(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each room's window averages.

    Returns:
        One row per ``location`` and window ``start_ms``, with ``avg_temp_c`` and ``smooth_c``.
    """
    averages = compute_room_averages(ROOM_READINGS.read(spark, data_dir))
    return smooth_exponentially(
        averages, ["location"], "avg_temp_c", weight, "smooth_c"
    )
