"""DuckDB SQL reference queries for ``room_streams``."""

from slackwater.plans.fragments_sql import (
    MEAN_C,
    ROOM_AVERAGES,
    floor_to_multiple,
    usable_readings,
)

ROOM_AVG_DEDUPLICATED = f"""
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM {usable_readings()}) GROUP BY location, start_ms
"""

ROOM_SLIDING_AVG = f"""
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM (SELECT location, temp_f, start_ms - unnest(range(0, 30000, 3000)) AS start_ms
      FROM {usable_readings()})
GROUP BY location, start_ms
"""

ROOM_AVG_CHAINED = f"""
SELECT location, {floor_to_multiple("start_ms", 60000)} AS start_ms, count(*) AS n_windows,
       avg(avg_temp_c) AS mean_c, min(avg_temp_c) AS min_c, max(avg_temp_c) AS max_c
FROM {ROOM_AVERAGES} GROUP BY 1, 2
"""
