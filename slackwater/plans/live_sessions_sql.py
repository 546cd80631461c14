"""DuckDB reference queries for the ``live_sessions`` results that do not depend on arrival order."""

from slackwater.plans.fragments_sql import EVENTS, with_session_start

SESSIONS_BACKFILL_THEN_STREAM = f"""
SELECT user_id, start_ms, max(ts_ms) + 21600000 AS end_ms, count(*) AS n,
       count(*) FILTER (ts_ms < (SELECT floor((min(ts_ms) + max(ts_ms)) / 2) FROM {EVENTS}))
           AS n_history
FROM {with_session_start(EVENTS, "user_id", 21600000)} GROUP BY user_id, start_ms
"""
