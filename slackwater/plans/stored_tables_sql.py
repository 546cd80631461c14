"""DuckDB SQL reference queries for the final contents of the tables in ``stored_tables``."""

from slackwater.plans.fragments_sql import (
    MEAN_C,
    RECORDS,
    with_session_start,
    usable_readings,
)

ROOM_WINDOW_UPSERT = f"""
SELECT location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c, max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM {usable_readings()}) GROUP BY location, start_ms
"""

SESSION_TABLE_MERGE = f"""
SELECT rec_key, start_ms, max(ts_ms) + 5 AS end_ms, count(*) AS n,
       count(*) FILTER (is_last) AS n_markers, max(seq) AS last_seq
FROM {with_session_start(RECORDS, "rec_key", 5)} GROUP BY rec_key, start_ms
"""

ROOM_ROLLUP_LEVELS = "UNION ALL".join(f"""
SELECT {size_ms}::BIGINT AS size_ms, location, start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM {usable_readings(size_ms)} GROUP BY location, start_ms
""" for size_ms in (3000, 60000, 3600000))
