"""DuckDB SQL reference queries for ``room_windows``."""

from slackwater.plans.fragments_sql import (
    MEAN_C,
    ROOM_AVERAGES,
    with_session_start,
    timed_readings,
    usable_readings,
)

FEED_WINDOW_TOTALS = f"""
SELECT start_ms, count(*) AS n_rows, count(temp_f) AS n_temps, sum(temp_f) AS sum_temp_f,
       {MEAN_C} AS avg_temp_c
FROM {timed_readings()} GROUP BY start_ms
"""

HOTTEST_ROOMS_PER_WINDOW = f"""
SELECT start_ms,
       row_number() OVER (PARTITION BY start_ms ORDER BY round(avg_temp_c, 6) DESC, location)::INT
           AS place,
       location, avg_temp_c
FROM {ROOM_AVERAGES} WHERE location IS NOT NULL QUALIFY place <= 3
"""

ROOM_REPORTING_SESSIONS = f"""
WITH readings AS (SELECT location, temp_f, time_ms AS ts_ms FROM {usable_readings()})
SELECT location, start_ms, max(ts_ms) + 5000 AS end_ms, count(*) AS n, {MEAN_C} AS avg_temp_c,
       start_ms - lag(max(ts_ms)) OVER (PARTITION BY location ORDER BY start_ms) AS silence_ms
FROM {with_session_start("readings", "location", 5000)} GROUP BY location, start_ms
"""

ROOM_HOT_EPISODES = f"""
SELECT location, min(start_ms) AS start_ms, max(start_ms) + 3000 AS end_ms, sum(n)::BIGINT AS n,
       max(avg_temp_c) AS peak_c
FROM (SELECT *, start_ms - 3000 * row_number() OVER (PARTITION BY location ORDER BY start_ms) AS run
      FROM {ROOM_AVERAGES} WHERE avg_temp_c > 30)
GROUP BY location, run
"""

ROOM_WINDOW_GAP_FILL = f"""
WITH series AS (
    SELECT *, lead(start_ms) OVER (PARTITION BY location ORDER BY start_ms) AS next_ms
    FROM {ROOM_AVERAGES})
SELECT location, start_ms, n, avg_temp_c FROM series
UNION ALL
SELECT location, unnest(range(start_ms + 3000, next_ms, 3000)), 0, avg_temp_c
FROM series WHERE next_ms - start_ms <= 21 * 3000
"""
