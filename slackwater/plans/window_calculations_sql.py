"""DuckDB SQL equivalents of the queries in ``window_calculations``."""

from slackwater.plans.fragments_sql import RECORDS, with_session_start, usable_readings

READINGS_FAR_FROM_MEDIAN = f"""
SELECT seq, location, start_ms, temp_f,
       quantile_disc(temp_f, 0.5) OVER (PARTITION BY location, start_ms) AS median_f
FROM (SELECT DISTINCT * FROM {usable_readings(60000)}) QUALIFY abs(temp_f - median_f) > 5
"""

PIECES_BETWEEN_MARKERS = f"""
SELECT rec_key, start_ms, piece_no, count(*) AS n,
       string_agg(coalesce(rec_value, ''), '' ORDER BY ts_ms, seq) AS payload,
       bool_or(is_last IS TRUE) AS is_complete
FROM (SELECT *, 1 + count(*) FILTER (is_last) OVER (
                    PARTITION BY rec_key, start_ms ORDER BY ts_ms, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS piece_no
      FROM {with_session_start(RECORDS, "rec_key", 5)})
GROUP BY rec_key, start_ms, piece_no
"""
