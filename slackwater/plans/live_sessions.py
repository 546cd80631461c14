"""Streaming sessionization, where watermarks can close a session before all its records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import (
    NUM_MICRO_BATCHES,
    FEED_LATENESS_MS,
    KEY_GAP_MS,
    USER_GAP_MS,
)
from slackwater.functions.measures import count_where, measured
from slackwater.operators.closing_sessions import AppendModeSessionizer
from slackwater.operators.sessions import merge_sessions
from slackwater.operators.triggered_sessions import DROPPED, TriggeredSessions
from slackwater.operators.triggers import ON_TIME, Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy, MicroBatchDelayPolicy
from slackwater.sources.feeds import event_time, timed_events, timed_records
from slackwater.sources.tables import ARRIVAL_LOG, EVENTS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns

SESSION_COLUMNS = ["rec_key", "start_ms", "end_ms", "n"]


def publish_closed_sessions(run: JobRun) -> DataStreamWriter:
    """Build the query that appends each key's session when a source watermark closes it."""
    n_behind = count_where(col("ts_ms") <= col("met_ms"))
    sessions = TriggeredSessions(KEY_GAP_MS, ["rec_key"], {"n_behind": n_behind})
    projection = columns(*SESSION_COLUMNS, "n_behind", "watermark_ms")
    feed = run.stream().drop("rec_value", "is_last")
    return TriggeredStream(run, sessions, SourceWatermarkPolicy(), projection).writer(
        feed
    )


def keyed_sessions_late(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Emit each key's sessions as source watermarks close them, with a count of late records.

    Returns:
        One row per session: ``rec_key``, ``start_ms``, ``end_ms``, record count ``n``,
        ``n_behind`` (records that arrived at or behind the watermark) and the closing
        ``watermark_ms``, which is null at the end of input.
    """
    job = StreamJob(
        ARRIVAL_LOG, publish_closed_sessions, ignores=["rec_value", "is_last"]
    )
    return job.replay(spark, data_dir, deliveries=deliveries)


def session_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record behind the watermark as kept, merged into an open session, or dropped.

    Returns:
        The record's ``seq``, ``rec_key`` and ``ts_ms``, the ``watermark_ms`` at arrival, and the
        outcome as ``fate``.
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    sessions = TriggeredSessions(KEY_GAP_MS, ["rec_key"])
    late_records = sessions.late_records(
        timed_records(log), SourceWatermarkPolicy().history(log)
    )
    return late_records.select("seq", "rec_key", "ts_ms", "watermark_ms", "fate")


def sessions_allowed_lateness(
    spark: SparkSession, data_dir: str, lateness_ms: int = FEED_LATENESS_MS
) -> DataFrame:
    """Emit each key's sessions on close, and again whenever late records extend or merge them.

    Returns:
        One row per emission: ``rec_key``, ``start_ms``, ``end_ms``, record count ``n``,
        ``n_new`` (records not previously emitted), ``reason`` and the ``emit_seq`` of the
        triggering row.
    """
    sessions = TriggeredSessions(
        KEY_GAP_MS, ["rec_key"], trigger=Trigger(lateness_ms=lateness_ms)
    )
    emissions = sessions.backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    return emissions.select(*SESSION_COLUMNS, "n_new", "reason", "emit_seq")


def session_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each complete session's dropped records and the fragments streaming splits it into.

    Every record is either dropped or in exactly one streaming session, so merging both sets
    reconstructs the complete sessions without a second pass over the log or a range join.

    Returns:
        One row per complete session: ``rec_key``, ``start_ms``, ``end_ms``, ``n``, ``n_dropped``
        and ``n_pieces``.
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    sessions = TriggeredSessions(KEY_GAP_MS, ["rec_key"])
    events = sessions.events(timed_records(log), SourceWatermarkPolicy().history(log))
    event = col("event")
    measures = {
        "n_dropped": count_where(event == DROPPED),
        "n_pieces": count_where(event == ON_TIME),
    }
    # A stuck clock produces many dropped records with the same timestamp, so pre-aggregate them.
    fragments = (
        events.filter(event.isin(DROPPED, ON_TIME))
        .groupBy("rec_key", "start_ms", "end_ms")
        .agg(F.sum("n").alias("n"), *measured(measures))
    )
    return merge_sessions(fragments, KEY_GAP_MS, ["rec_key"], measures)


def backfill_then_stream(cutover_ms: int, gap_ms: int = USER_GAP_MS) -> StreamJob:
    """Build a job that sessionizes stored events before ``cutover_ms`` and streams the rest.

    Sessions completed by the backfill are published first. Those that an event at the cutover
    could still extend become the stream's initial state, so no session is split at the cutover.
    ``n_history`` counts a session's backfilled events.
    """
    # An event exactly at a session's end still joins it, so delay the watermark by an extra 1 ms.
    watermark_policy = MicroBatchDelayPolicy(delay_ms=1)

    def build_query(run: JobRun) -> DataStreamWriter:
        is_historical = col("ts_ms") < cutover_ms
        sessions = AppendModeSessionizer(
            gap_ms, ["user_id"], {"n_history": count_where(is_historical)}
        )
        stream = TriggeredStream(run, sessions, watermark_policy)
        stream.backfill(
            timed_events(run.stored()).filter(is_historical), until=cutover_ms - 2
        )
        live_events = timed_events(run.stream()).filter(~is_historical)
        return stream.writer(live_events.select("user_id", "ts_ms"))

    return StreamJob(
        EVENTS,
        build_query,
        order=event_time,
        ignores=["event_id", "event_type", "value"],
    )


def sessions_backfill_then_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Backfill user sessions for the first half of the event-time range and stream the rest.

    Returns:
        One row per session: ``user_id``, ``start_ms``, ``end_ms``, event count ``n`` and
        backfilled event count ``n_history``.
    """
    events = timed_events(EVENTS.read(spark, data_dir))
    min_ts_ms, max_ts_ms = events.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    cutover_ms = 0 if min_ts_ms is None else (min_ts_ms + max_ts_ms) // 2
    return backfill_then_stream(cutover_ms).replay(
        spark, data_dir, deliveries=deliveries
    )
