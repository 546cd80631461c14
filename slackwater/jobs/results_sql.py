"""DuckDB reference queries that compute the jobs' expected output over a full table, for tests."""

from slackwater.plans.fragments_sql import (
    MEAN_C,
    RECORDS,
    SLIDING_RECORDS,
    floor_to_multiple,
    with_session_start,
    timed_readings,
)

ROOM_AVERAGES_BY_WINDOW_END = f"""
SELECT location, {MEAN_C} AS temp_c, start_ms + 3000 AS time_ms
FROM {timed_readings()} GROUP BY location, start_ms
"""

ROOM_AVERAGES_BY_WINDOW_START = f"""
SELECT make_timestamp(start_ms * 1000) AS w_start, location, {MEAN_C} AS avg_temp_c
FROM {timed_readings()} GROUP BY location, start_ms
"""

_LABEL = "concat('MyRecord(', rec_value, ',', ts_ms, CASE WHEN is_last THEN ',last=true' END, ')')"
_WINDOW = "concat('TimeWindow{start=', start_ms, ', end=', end_ms, '}')"

SLIDING_WINDOW_LINES = f"""
SELECT start_ms, start_ms + 10 AS end_ms, count(*) AS n,
       {_WINDOW} || ' triggered : ' || string_agg({_LABEL}, ',' ORDER BY ts_ms, seq) AS line
FROM {SLIDING_RECORDS} WHERE coalesce(start_ms + 9 > met_ms, true) GROUP BY start_ms
"""

BRIDGED_SESSION_LINES = f"""
SELECT start_ms, max(ts_ms) + 3 AS end_ms, count(*) AS n,
       {_WINDOW} || ' : ' || string_agg({_LABEL}, ', ' ORDER BY ts_ms, seq) AS line
FROM {with_session_start(RECORDS, "kind", 3)} GROUP BY start_ms
"""

VALIDATED_LINES = r"""
WITH split AS (
    SELECT line_id, [trim(part, ' ' || chr(9) || chr(13)) FOR part IN string_split(raw_text, ',')]
        AS fields
    FROM reading_lines),
judged AS (
    SELECT *, CASE
        WHEN coalesce(len(fields), 0) <> 3 THEN 'malformed'
        WHEN fields = ['location', 'temp', 'time'] THEN 'header'
        WHEN fields[1] = '' THEN 'bad_location'
        WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+(\.[0-9]+)?')
             OR isfinite(try_cast(fields[2] AS DOUBLE)) IS NOT TRUE THEN 'bad_temp'
        WHEN NOT regexp_full_match(fields[3], '[+-]?[0-9]+')
             OR try_cast(fields[3] AS BIGINT) IS NULL THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM split)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS location,
       CASE WHEN status = 'ok' THEN try_cast(fields[2] AS DOUBLE) END AS temp_f,
       CASE WHEN status = 'ok' THEN try_cast(fields[3] AS BIGINT) END AS time_ms
FROM judged
"""

ROOM_AVERAGES_FROM_LINES = f"""
SELECT location, {floor_to_multiple("time_ms", 3000)} AS start_ms, count(*) AS n, {MEAN_C} AS avg_temp_c
FROM ({VALIDATED_LINES}) WHERE status = 'ok' GROUP BY 1, 2
"""
