"""Sessions that report early when the watermark reaches a marker, and again only if they grew."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import (
    NUM_MICRO_BATCHES,
    FEED_LATENESS_MS,
    KEY_GAP_MS,
    USER_GAP_MS,
)
from slackwater.functions.event_time import HOUR
from slackwater.functions.measures import Measures, in_order, members
from slackwater.operators.triggered_sessions import (
    TriggeredSessions,
    as_changelog,
    count_records,
)
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import (
    SourceWatermarkPolicy,
    MicroBatchDelayPolicy,
    PeriodicPolicy,
    EventTimeBatchDelayPolicy,
)
from slackwater.plans.live_sessions import SESSION_COLUMNS
from slackwater.sources.feeds import event_time, timed_events, timed_records
from slackwater.sources.tables import ARRIVAL_LOG, EVENTS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns


def build_early_sessions(
    measures: Measures | None = None, lateness_ms: int = 0
) -> TriggeredSessions:
    """Build the record feed's keyed session operator, with ``is_last`` as the early-firing marker."""
    trigger = Trigger(col("is_last"), lateness_ms)
    return TriggeredSessions(KEY_GAP_MS, ["rec_key"], measures or {}, trigger)


def early_sessions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyed streaming job's emissions from the stored log, including session members.

    Returns:
        One row per emission: ``rec_key``, ``start_ms``, ``end_ms``, record count ``n``,
        ``members`` (values ordered by event time), ``reason`` and the watermark's ``emit_seq``.
    """
    sessions = build_early_sessions({"members": members("ts_ms", "seq", "rec_value")})
    emissions = sessions.backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    ordered_values = in_order("members", "rec_value").alias("members")
    return emissions.select(*SESSION_COLUMNS, ordered_values, "reason", "emit_seq")


def early_session_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early results as a changelog of additions and retractions to avoid double counting.

    Returns:
        A session's ``rec_key``, ``start_ms``, ``end_ms`` and ``n`` with ``change_type`` ``add``
        when it is emitted, and again with ``retract`` when a later emission supersedes it.
        ``watermark_ms`` is the triggering watermark, or null at the end of input.
    """
    emissions = build_early_sessions().backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    return as_changelog(emissions).select(
        *SESSION_COLUMNS, "change_type", "watermark_ms"
    )


def open_sessions_at_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions still open at the end of the log, with emitted and pending counts.

    Returns:
        One row per open session: ``rec_key``, ``start_ms``, ``end_ms``, record count ``n``,
        ``n_emitted`` (records already emitted) and ``n_pending`` (markers the watermark has not
        yet reached).
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    watermark_history = SourceWatermarkPolicy().history(log)
    open_sessions = (
        build_early_sessions()
        .advance(timed_records(log), watermark_history, until=watermark_history.latest)
        .held
    )
    n_emitted = count_records("standing")
    n_pending = count_records("markers")
    return open_sessions.select(
        *SESSION_COLUMNS, n_emitted.alias("n_emitted"), n_pending.alias("n_pending")
    )


def early_result_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per key, the sessions emitted in full before closing and the extra emissions incurred.

    Superseded emissions always occur before the session closes, so the number of sessions emitted
    in full early is the number of pre-close emissions minus the superseded ones.

    Returns:
        One row per ``rec_key``: ``n_sessions``, ``n_ahead`` (sessions emitted in full early),
        ``n_superseded`` (emissions replaced by a later one) and the total ``n_emissions``.
    """
    emissions = build_early_sessions().backfill(
        ARRIVAL_LOG.read(spark, data_dir), SourceWatermarkPolicy()
    )
    n_superseded = F.sum(size("replaces"))
    n_before_close = count_if(col("watermark_ms") < col("end_ms") - 1)
    return emissions.groupBy("rec_key").agg(
        (count("*") - n_superseded).alias("n_sessions"),
        (n_before_close - n_superseded).alias("n_ahead"),
        n_superseded.alias("n_superseded"),
        count("*").alias("n_emissions"),
    )


def publish_early_and_late_sessions(run: JobRun, lateness_ms: int) -> DataStreamWriter:
    """Build the query that appends every session emission and evicts expired sessions from state."""
    projection = columns(*SESSION_COLUMNS, "n_new", "reason", "emit_seq")
    stream = TriggeredStream(
        run,
        build_early_sessions(lateness_ms=lateness_ms),
        SourceWatermarkPolicy(),
        projection,
    )
    return stream.writer(run.stream().drop("rec_value"))


def early_sessions_allowed_lateness(
    spark: SparkSession,
    data_dir: str,
    lateness_ms: int = FEED_LATENESS_MS,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Stream sessions with early, on-time and late emissions.

    Returns:
        One row per emission, with the same columns as ``sessions_allowed_lateness``.
    """
    build_query = partial(publish_early_and_late_sessions, lateness_ms=lateness_ms)
    job = StreamJob(ARRIVAL_LOG, build_query, ignores=["rec_value"])
    return job.replay(spark, data_dir, deliveries=deliveries)


def publish_purchase_sessions(run: JobRun) -> DataStreamWriter:
    """Build the query that appends user sessions, with hourly watermarks and purchases as markers."""
    projection = columns(
        "user_id", "start_ms", "end_ms", "n", "n_new", "reason", "watermark_ms"
    )
    trigger = Trigger(marker=col("event_type") == "purchase")
    sessions = TriggeredSessions(USER_GAP_MS, ["user_id"], trigger=trigger)
    events = timed_events(run.stream()).drop("event_id", "value")
    return TriggeredStream(run, sessions, PeriodicPolicy(HOUR), projection).writer(
        events
    )


def purchase_early_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Emit a user's session after each hour with a purchase, and on close if it has new events.

    Returns:
        One row per emission: ``user_id``, ``start_ms``, ``end_ms``, event count ``n``, ``n_new``
        (events not previously emitted), ``reason`` and ``watermark_ms`` (the last millisecond of
        the hour).
    """
    job = StreamJob(
        EVENTS, publish_purchase_sessions, event_time, ignores=["event_id", "value"]
    )
    return job.replay(spark, data_dir, deliveries=deliveries)


def batch_watermark_job(delay_ms: int = 0, batch_ms: int | None = None) -> StreamJob:
    """Build an early-firing job whose watermark lags each batch's maximum event time.

    Source watermarks are not used. With ``batch_ms``, batches are derived from the records (see
    ``EventTimeBatchDelayPolicy``). Otherwise each micro-batch is one batch, so results depend on
    when files arrive.
    """
    projection = columns(*SESSION_COLUMNS, "n_new", "reason", "watermark_ms")
    watermark_policy = (
        EventTimeBatchDelayPolicy(batch_ms, delay_ms)
        if batch_ms
        else MicroBatchDelayPolicy(delay_ms)
    )

    def build_query(run: JobRun) -> DataStreamWriter:
        stream = TriggeredStream(
            run, build_early_sessions(), watermark_policy, projection
        )
        return stream.writer(timed_records(run.stream()).drop("rec_value"))

    return StreamJob(ARRIVAL_LOG, build_query, ignores=["rec_value"])


def early_sessions_batch_watermark(
    spark: SparkSession,
    data_dir: str,
    batch_ms: int = 2,
    deliveries: int = NUM_MICRO_BATCHES,
) -> DataFrame:
    """Replay the stored log's records through ``batch_watermark_job`` in arrival order.

    A batch ends whenever the maximum event time enters a new ``batch_ms`` period. The period is
    shorter than the session gap, so a marker can fire while its session is still open.

    Returns:
        One row per emission, with the same columns as ``keyed_early_session_job``.
    """
    return batch_watermark_job(batch_ms=batch_ms).replay(
        spark, data_dir, deliveries=deliveries
    )
