"""DuckDB SQL reference queries for ``room_triggers``."""

from slackwater.plans.fragments_sql import (
    PRECEDING_ROWS_WINDOW,
    MEAN_C,
    timed_readings,
    usable_readings,
)

ROOM_AVG_ZERO_LAG = f"""
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM (SELECT *, max(time_ms) OVER ({PRECEDING_ROWS_WINDOW}) AS newest_ms, max(time_ms) OVER () AS final_ms
      FROM {timed_readings()})
WHERE coalesce(newest_ms < start_ms + 3000, true) AND final_ms >= start_ms + 3000
GROUP BY location, start_ms
"""

ROOM_AVG_ALLOWED_LATENESS = f"""
WITH kept AS (
    SELECT *, coalesce(max(time_ms) OVER ({PRECEDING_ROWS_WINDOW}) - start_ms, 0) AS age_ms
    FROM (SELECT DISTINCT * FROM {usable_readings()}) QUALIFY age_ms < 33000)
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c, 'on_time' AS reason,
       NULL::BIGINT AS late_seq
FROM kept WHERE age_ms < 3000 GROUP BY location, start_ms
UNION ALL
SELECT location, start_ms, count(*) OVER so_far, (avg(temp_f) OVER so_far - 32) * 0.556, 'late', seq
FROM kept WINDOW so_far AS (PARTITION BY location, start_ms ORDER BY seq) QUALIFY age_ms >= 3000
"""

ROOM_AVG_GATEWAY_WATERMARKS = f"""
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM {usable_readings()} AS reading
LEFT JOIN (
    SELECT start_ms, max(reached_seq) AS close_seq
    FROM (SELECT start_ms, gateway_id, min(seq) AS reached_seq
          FROM (SELECT DISTINCT start_ms FROM {usable_readings()})
          JOIN gateway_watermarks ON watermark_ms >= start_ms + 2999
          GROUP BY start_ms, gateway_id)
    GROUP BY start_ms HAVING count(*) = (SELECT count(DISTINCT gateway_id) FROM gateway_watermarks)
) USING (start_ms)
WHERE close_seq IS NULL OR seq <= close_seq
GROUP BY location, start_ms
"""

LATE_DATA_CORRECTIONS = f"""
SELECT location, start_ms, count(*) FILTER (is_live) AS n_live, count(*) AS n_final,
       (avg(temp_f) FILTER (is_live) - 32) * 0.556 AS live_c, {MEAN_C} AS final_c
FROM (SELECT *, coalesce(max(time_ms) OVER ({PRECEDING_ROWS_WINDOW}) < start_ms + 3000, true) AS is_live
      FROM {usable_readings()})
GROUP BY location, start_ms HAVING n_live < n_final
"""
