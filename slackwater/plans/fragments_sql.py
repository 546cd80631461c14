"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define the expected output of each job or report, favoring clarity over
scalability. The library never runs them; the tests compare actual results against them.
"""


def floor_to_multiple(time_expr: str, step_ms: int) -> str:
    """Return SQL that floors ``time_expr``, which may be negative, to a multiple of ``step_ms``."""
    return f"({time_expr} - ({time_expr} % {step_ms} + {step_ms}) % {step_ms})"


def timed_readings(window_ms: int = 3000) -> str:
    """Return SQL for timestamped readings with window ``start_ms`` and non-finite values nulled."""
    return f"""(
    SELECT * REPLACE (CASE WHEN isfinite(temp_f) THEN temp_f END AS temp_f),
           {floor_to_multiple("time_ms", window_ms)} AS start_ms
    FROM room_readings WHERE time_ms IS NOT NULL)"""


def usable_readings(window_ms: int = 3000) -> str:
    """Return SQL for timestamped readings with a finite temperature, adding window ``start_ms``."""
    return f"(SELECT * FROM {timed_readings(window_ms)} WHERE temp_f IS NOT NULL)"


def with_session_start(relation: str, partition_by: str, gap: int | str) -> str:
    """Return SQL that adds the session's ``start_ms`` to each row of ``relation``."""
    return f"""(
    SELECT *, max(opening) OVER (PARTITION BY {partition_by} ORDER BY ts_ms) AS start_ms
    FROM (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY {partition_by} ORDER BY ts_ms) <= {gap}
                         THEN NULL ELSE ts_ms END AS opening
          FROM {relation}))"""


PRECEDING_ROWS_WINDOW = "ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

MEAN_C = "(avg(temp_f) - 32) * 0.556"

ROOM_AVERAGES = f"""(
    SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
    FROM {usable_readings()} GROUP BY location, start_ms)"""

RECORDS = "(SELECT * FROM arrival_log WHERE kind = 'record' AND ts_ms IS NOT NULL)"

# The arrival log with the watermark in effect when each row arrived.
LOG_WITH_WATERMARKS = f"""(
    SELECT *, max(CASE WHEN kind = 'watermark' THEN ts_ms END) OVER ({PRECEDING_ROWS_WINDOW}) AS met_ms
    FROM arrival_log)"""

# Rows that advance the watermark, each with the earliest event time it newly covers.
WATERMARK_ADVANCES = f"""(
    SELECT seq AS emit_seq, ts_ms AS watermark_ms,
           coalesce(met_ms + 1, -9223372036854775807) AS from_ms
    FROM {LOG_WITH_WATERMARKS}
    WHERE kind = 'watermark' AND ts_ms IS NOT NULL AND (met_ms IS NULL OR ts_ms > met_ms))"""

# Each record exploded into its two sliding windows (10 ms size, 5 ms slide).
SLIDING_RECORDS = f"""(
    SELECT *, {floor_to_multiple("ts_ms", 5)} - unnest([0, 5]) AS start_ms
    FROM {LOG_WITH_WATERMARKS} WHERE kind = 'record' AND ts_ms IS NOT NULL)"""

EVENTS = f"""(
    SELECT *, {floor_to_multiple("epoch_us(ts)", 1000)} // 1000 AS ts_ms FROM events WHERE ts IS NOT NULL)"""
