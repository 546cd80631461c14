"""DuckDB reference queries for ``complete_sessions``."""

from slackwater.plans.fragments_sql import (
    EVENTS,
    RECORDS,
    floor_to_multiple,
    with_session_start,
)

USER_SESSIONS = f"""
SELECT user_id, start_ms, max(ts_ms) + 21600000 AS end_ms, count(*) AS n,
       sum(value) FILTER (isfinite(value)) AS total_value,
       list(event_type ORDER BY ts_ms, event_id, event_type NULLS FIRST) AS event_types
FROM {with_session_start(EVENTS, "user_id", 21600000)} GROUP BY user_id, start_ms
"""

RECORD_SESSION_TAGS = f"""
SELECT seq, rec_key, start_ms, max(ts_ms) OVER members + 5 AS end_ms, count(*) OVER members AS n,
       row_number() OVER (members ORDER BY ts_ms, seq) AS member_no
FROM {with_session_start(RECORDS, "rec_key", 5)} WINDOW members AS (PARTITION BY rec_key, start_ms)
"""

CONCURRENT_SESSIONS = f"""
WITH instants AS (
    SELECT rec_key, start_ms, unnest(range(start_ms, max(ts_ms) + 5)) AS at_ms
    FROM {with_session_start(RECORDS, "rec_key", 5)} GROUP BY rec_key, start_ms)
SELECT {floor_to_multiple("at_ms", 1000)} AS second_ms, count(DISTINCT (rec_key, start_ms)) AS n_active,
       count(*) FILTER (at_ms = start_ms) AS n_started, max(level) AS peak
FROM (SELECT *, count(*) OVER (PARTITION BY at_ms) AS level FROM instants) GROUP BY 1
"""

SESSION_GAP_SWEEP = f"""
WITH gaps AS (SELECT unnest([1, 3, 5, 10, 50, 1000])::BIGINT AS gap_ms),
tried AS (SELECT rec_key, ts_ms, unnest((SELECT list(gap_ms) FROM gaps)) AS gap_ms FROM {RECORDS}),
sessions AS (
    SELECT gap_ms, count(*) AS n, max(ts_ms) - start_ms + gap_ms AS length_ms
    FROM {with_session_start("tried", "rec_key, gap_ms", "gap_ms")} GROUP BY gap_ms, rec_key, start_ms)
SELECT gap_ms, count(n) AS n_sessions, count(*) FILTER (n = 1) AS n_single, max(n) AS max_n,
       avg(length_ms) AS mean_length_ms
FROM gaps LEFT JOIN sessions USING (gap_ms) GROUP BY gap_ms
"""
