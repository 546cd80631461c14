"""Compare each job and report that can be expressed in SQL with its reference query."""

from slackwater.jobs import (
    ingest_lines,
    lines_to_room_avg,
    results_sql,
    room_avg_function,
    room_avg_sql,
    room_avg_table,
    session_bridge,
    sliding_members,
)
from slackwater.plans import (
    complete_sessions,
    complete_sessions_sql,
    feed_windows,
    feed_windows_sql,
    live_sessions,
    live_sessions_sql,
    room_streams,
    room_streams_sql,
    room_triggers,
    room_triggers_sql,
    room_windows,
    room_windows_sql,
    stored_tables,
    stored_tables_sql,
    watermark_reports,
    watermark_reports_sql,
    window_calculations,
    window_calculations_sql,
)
from tests.datasets import assert_same_rows, parametrize_queries

SQL_BY_QUERY = {
    room_avg_function.room_avg_function_job: results_sql.ROOM_AVERAGES_BY_WINDOW_END,
    room_avg_table.room_avg_table_job: results_sql.ROOM_AVERAGES_BY_WINDOW_START,
    room_avg_sql.room_avg_sql_job: results_sql.ROOM_AVERAGES_BY_WINDOW_START,
    sliding_members.sliding_members_job: results_sql.SLIDING_WINDOW_LINES,
    session_bridge.session_bridge_job: results_sql.BRIDGED_SESSION_LINES,
    ingest_lines.reading_lines_ingest: results_sql.VALIDATED_LINES,
    lines_to_room_avg.raw_lines_to_room_avg: results_sql.ROOM_AVERAGES_FROM_LINES,
    room_streams.room_avg_deduplicated: room_streams_sql.ROOM_AVG_DEDUPLICATED,
    stored_tables.room_window_upsert: stored_tables_sql.ROOM_WINDOW_UPSERT,
    stored_tables.session_table_merge: stored_tables_sql.SESSION_TABLE_MERGE,
    live_sessions.sessions_backfill_then_stream: live_sessions_sql.SESSIONS_BACKFILL_THEN_STREAM,
    watermark_reports.watermark_at_arrival: watermark_reports_sql.WATERMARK_AT_ARRIVAL,
    watermark_reports.watermark_progress: watermark_reports_sql.WATERMARK_PROGRESS,
    room_triggers.room_avg_zero_lag: room_triggers_sql.ROOM_AVG_ZERO_LAG,
    room_triggers.room_avg_gateway_watermarks: room_triggers_sql.ROOM_AVG_GATEWAY_WATERMARKS,
    feed_windows.tumbling_emit_on_close: feed_windows_sql.TUMBLING_EMIT_ON_CLOSE,
    feed_windows.sliding_late_records: feed_windows_sql.SLIDING_LATE_RECORDS,
    room_triggers.room_avg_allowed_lateness: room_triggers_sql.ROOM_AVG_ALLOWED_LATENESS,
    feed_windows.sliding_allowed_lateness: feed_windows_sql.SLIDING_ALLOWED_LATENESS,
    room_streams.room_sliding_avg: room_streams_sql.ROOM_SLIDING_AVG,
    room_windows.feed_window_totals: room_windows_sql.FEED_WINDOW_TOTALS,
    complete_sessions.user_sessions: complete_sessions_sql.USER_SESSIONS,
    complete_sessions.record_session_tags: complete_sessions_sql.RECORD_SESSION_TAGS,
    window_calculations.room_window_function: window_calculations_sql.READINGS_FAR_FROM_MEDIAN,
    window_calculations.session_window_function: window_calculations_sql.PIECES_BETWEEN_MARKERS,
    room_streams.room_avg_chained: room_streams_sql.ROOM_AVG_CHAINED,
    stored_tables.room_rollup_levels: stored_tables_sql.ROOM_ROLLUP_LEVELS,
    room_windows.room_reporting_sessions: room_windows_sql.ROOM_REPORTING_SESSIONS,
    room_windows.room_hot_episodes: room_windows_sql.ROOM_HOT_EPISODES,
    room_windows.room_window_gap_fill: room_windows_sql.ROOM_WINDOW_GAP_FILL,
    room_windows.hottest_rooms_per_window: room_windows_sql.HOTTEST_ROOMS_PER_WINDOW,
    complete_sessions.concurrent_sessions: complete_sessions_sql.CONCURRENT_SESSIONS,
    room_triggers.late_data_corrections: room_triggers_sql.LATE_DATA_CORRECTIONS,
    watermark_reports.watermark_delay_sweep: watermark_reports_sql.WATERMARK_DELAY_SWEEP,
    complete_sessions.session_gap_sweep: complete_sessions_sql.SESSION_GAP_SWEEP,
    watermark_reports.gateway_watermark_audit: watermark_reports_sql.GATEWAY_WATERMARK_AUDIT,
    feed_windows.window_heavy_keys: feed_windows_sql.WINDOW_HEAVY_KEYS,
    watermark_reports.watermark_delay_fit: watermark_reports_sql.WATERMARK_DELAY_FIT,
    room_windows.room_sliding_backfill: room_streams_sql.ROOM_SLIDING_AVG,
    feed_windows.allowed_lateness_sweep: feed_windows_sql.ALLOWED_LATENESS_SWEEP,
}


@parametrize_queries(*SQL_BY_QUERY)
def test_result_matches_reference_sql(dataset, query, result):
    assert_same_rows(result, dataset.sql(SQL_BY_QUERY[query]))
