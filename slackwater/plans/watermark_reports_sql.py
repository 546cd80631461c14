"""DuckDB SQL equivalents of the queries in ``watermark_reports``."""

from slackwater.plans.fragments_sql import (
    PRECEDING_ROWS_WINDOW,
    LOG_WITH_WATERMARKS,
    timed_readings,
    usable_readings,
)

WATERMARK_AT_ARRIVAL = f"""
SELECT seq, rec_key, ts_ms, met_ms AS watermark_ms, coalesce(ts_ms <= met_ms, false) AS is_behind
FROM {LOG_WITH_WATERMARKS} WHERE kind = 'record'
"""

WATERMARK_PROGRESS = f"""
SELECT seq, greatest(ts_ms, met_ms) AS in_force_ms,
       CASE WHEN ts_ms = met_ms THEN 'repeat' WHEN ts_ms < met_ms THEN 'regress' ELSE 'advance' END
           AS effect,
       n_so_far - lag(n_so_far, 1, 0) OVER (ORDER BY seq) AS n_records,
       newest_ms - in_force_ms AS lag_ms
FROM (SELECT *, count(*) FILTER (kind = 'record') OVER (ORDER BY seq) AS n_so_far,
             max(ts_ms) FILTER (kind = 'record') OVER (ORDER BY seq) AS newest_ms
      FROM {LOG_WITH_WATERMARKS} WHERE ts_ms IS NOT NULL)
WHERE kind = 'watermark'
"""

GATEWAY_WATERMARK_AUDIT = f"""
WITH stands AS (
    SELECT gateway_id, seq, max(watermark_ms) OVER (PARTITION BY gateway_id ORDER BY seq) AS met_ms
    FROM gateway_watermarks)
SELECT reading.gateway_id, count(*) AS n, count(*) - count(met_ms) AS n_uncovered,
       count(*) FILTER (time_ms <= met_ms) AS n_behind,
       max(met_ms - time_ms) FILTER (time_ms <= met_ms) AS max_behind_ms
FROM (SELECT DISTINCT * FROM {timed_readings()}) AS reading
ASOF LEFT JOIN stands ON reading.gateway_id = stands.gateway_id AND reading.seq > stands.seq
GROUP BY reading.gateway_id
"""

WATERMARK_DELAY_SWEEP = f"""
WITH delays AS (SELECT unnest([0, 1000, 3000, 10000, 30000, 60000, 300000])::BIGINT AS delay_ms),
windows AS (
    SELECT delay_ms, count(*) AS n,
           count(*) FILTER (newest_ms - delay_ms >= start_ms + 3000) AS lost
    FROM (SELECT *, max(time_ms) OVER ({PRECEDING_ROWS_WINDOW}) AS newest_ms,
                 unnest((SELECT list(delay_ms) FROM delays)) AS delay_ms
          FROM {usable_readings()})
    GROUP BY delay_ms, location, start_ms)
SELECT delay_ms, coalesce(sum(n - lost), 0)::BIGINT AS n_kept,
       coalesce(sum(lost), 0)::BIGINT AS n_dropped, count(*) FILTER (lost > 0) AS n_windows_hit,
       count(*) FILTER (lost = n) AS n_windows_lost
FROM delays LEFT JOIN windows USING (delay_ms) GROUP BY delay_ms
"""

WATERMARK_DELAY_FIT = f"""
WITH needs AS (
    SELECT gateway_id,
           greatest(max(time_ms) OVER (PARTITION BY gateway_id {PRECEDING_ROWS_WINDOW}) - start_ms - 2999, 0)
               AS needed_ms,
           row_number() OVER (PARTITION BY gateway_id ORDER BY seq)
               <= (count(*) OVER (PARTITION BY gateway_id) + 1) // 2 AS trains
    FROM (SELECT DISTINCT * FROM {timed_readings()})),
fitted AS (
    SELECT gateway_id, list(needed_ms ORDER BY needed_ms)[(99 * count(*) + 99) // 100] AS delay_ms
    FROM needs WHERE trains GROUP BY gateway_id)
SELECT gateway_id, delay_ms, count(*) FILTER (trains) AS n_train,
       count(*) FILTER (NOT trains) AS n_test,
       count(*) FILTER (NOT trains AND needed_ms > delay_ms) AS n_test_dropped
FROM needs JOIN fitted USING (gateway_id) GROUP BY gateway_id, delay_ms
"""
