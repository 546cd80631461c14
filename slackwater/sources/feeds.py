"""Conversion of raw tables to feeds.

Operators take a *feed*: a table or stream with the event time in ``ts_ms`` and, where needed, the
arrival order in ``seq``. Rows with a null event time cannot be assigned to a window and are
filtered out here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_millis

from slackwater.functions.temperature import is_finite


def as_feed(df: DataFrame, time_ms: Column, order: Column | None = None) -> DataFrame:
    """Add ``ts_ms`` (epoch milliseconds) and optionally ``seq``, dropping null event times."""
    feed = df.filter(time_ms.isNotNull()).withColumn("ts_ms", time_ms.cast("bigint"))
    return feed if order is None else feed.withColumn("seq", order.cast("bigint"))


def timed_readings(readings: DataFrame) -> DataFrame:
    """Return room readings with a non-null event time, regardless of temperature."""
    return as_feed(readings, col("time_ms")).drop("time_ms")


def usable_readings(readings: DataFrame) -> DataFrame:
    """Return room readings with a non-null event time and a finite temperature."""
    return timed_readings(readings).filter(is_finite(col("temp_f")))


def is_record() -> Column:
    """Return a predicate that matches data records in an arrival log."""
    return col("kind") == "record"


def is_watermark() -> Column:
    """Return a predicate that matches source watermarks in an arrival log."""
    return col("kind") == "watermark"


def timed_records(log: DataFrame) -> DataFrame:
    """Return arrival log records with a non-null event time."""
    return log.filter(is_record() & col("ts_ms").isNotNull()).drop("kind")


def event_time() -> Column:
    """Return a user event's timestamp, floored to epoch milliseconds."""
    return unix_millis("ts")


def timed_events(events: DataFrame) -> DataFrame:
    """Return user events with a non-null event time, assuming they arrive in event-time order."""
    return as_feed(events, event_time(), order=col("ts_ms")).drop("ts")
