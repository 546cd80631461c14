"""DuckDB reference queries for ``feed_windows``."""

from slackwater.plans.fragments_sql import (
    RECORDS,
    WATERMARK_ADVANCES,
    SLIDING_RECORDS,
    LOG_WITH_WATERMARKS,
    floor_to_multiple,
)

TUMBLING_EMIT_ON_CLOSE = f"""
SELECT rec_key, start_ms, n, emit_seq, watermark_ms
FROM (SELECT rec_key, {floor_to_multiple("ts_ms", 10)} AS start_ms, count(*) AS n
      FROM {LOG_WITH_WATERMARKS}
      WHERE kind = 'record' AND ts_ms IS NOT NULL AND coalesce(start_ms + 9 > met_ms, true)
      GROUP BY 1, 2)
LEFT JOIN {WATERMARK_ADVANCES} ON start_ms + 9 BETWEEN from_ms AND watermark_ms
"""

SLIDING_LATE_RECORDS = f"""
SELECT seq, ts_ms, start_ms, met_ms AS watermark_ms,
       count(*) OVER (PARTITION BY seq) = 2 AS lost_entirely
FROM {SLIDING_RECORDS} WHERE start_ms + 9 <= met_ms
"""

SLIDING_ALLOWED_LATENESS = f"""
WITH kept AS (
    SELECT *, coalesce(start_ms + 9 <= met_ms, false) AS is_late
    FROM {SLIDING_RECORDS} WHERE coalesce(start_ms + 29 > met_ms, true))
SELECT start_ms, n, 'on_time' AS reason, watermark_ms, emit_seq
FROM (SELECT start_ms, count(*) AS n FROM kept WHERE NOT is_late GROUP BY start_ms)
LEFT JOIN {WATERMARK_ADVANCES} ON start_ms + 9 BETWEEN from_ms AND watermark_ms
UNION ALL
SELECT start_ms, count(*) OVER (PARTITION BY start_ms ORDER BY seq), 'late', met_ms, seq
FROM kept QUALIFY is_late
"""

ALLOWED_LATENESS_SWEEP = "UNION ALL".join(f"""
SELECT {lateness_ms}::BIGINT AS lateness_ms,
       count(*) FILTER (coalesce(met_ms < start_ms + 9, true)) AS n_on_time,
       count(*) FILTER (met_ms >= start_ms + 9 AND met_ms < start_ms + 9 + {lateness_ms}) AS n_late,
       count(*) FILTER (met_ms >= start_ms + 9 + {lateness_ms}) AS n_dropped
FROM {SLIDING_RECORDS}
""" for lateness_ms in (0, 5, 20, 100, 1000, 60000))

WINDOW_HEAVY_KEYS = f"""
SELECT *, sum(n_key) OVER (PARTITION BY start_ms)::BIGINT AS n_window
FROM (SELECT {floor_to_multiple("ts_ms", 60000)} AS start_ms, rec_key, count(*) AS n_key
      FROM {RECORDS} WHERE rec_key IS NOT NULL GROUP BY 1, 2)
QUALIFY n_key * 20 >= n_window
"""
