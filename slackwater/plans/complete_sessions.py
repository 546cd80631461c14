"""Batch sessionization over complete stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from slackwater.defaults import KEY_GAP_MS, USER_GAP_MS
from slackwater.functions.event_time import SECOND, floor_to
from slackwater.functions.measures import in_order, members, total
from slackwater.functions.temperature import finite_or_null
from slackwater.operators.sessions import (
    sessionize,
    sessionize_for_gaps,
    assign_sessions,
)
from slackwater.operators.stretches import sessionize_with_max_length
from slackwater.sources.feeds import timed_events, timed_records
from slackwater.sources.tables import ARRIVAL_LOG, EVENTS

CANDIDATE_GAPS_MS = (1, 3, 5, 10, 50, 1_000)


def user_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = USER_GAP_MS
) -> DataFrame:
    """Compute each user's sessions with their event count, total value and ordered event types.

    Returns:
        One row per session: ``user_id``, ``start_ms``, ``end_ms``, ``n``, ``total_value`` (the sum
        of finite values) and ``event_types`` ordered by event time.
    """
    measures = {
        "total_value": total(finite_or_null(col("value"))),
        "event_types": members("ts_ms", "event_id", "event_type"),
    }
    sessions = sessionize(
        timed_events(EVENTS.read(spark, data_dir)), gap_ms, ["user_id"], measures
    )
    return sessions.withColumn("event_types", in_order("event_types", "event_type"))


def record_session_tags(
    spark: SparkSession, data_dir: str, gap_ms: int = KEY_GAP_MS
) -> DataFrame:
    """Tag each record with its keyed session's bounds and size, and its position in the session.

    Returns:
        Each record's ``seq`` and ``rec_key``, its session's ``start_ms``, ``end_ms`` and ``n``, and
        its position ``member_no``, ordered by event time and then arrival.
    """
    records = _read_records(spark, data_dir).select("seq", "rec_key", "ts_ms")
    return assign_sessions(records, gap_ms, ["rec_key"]).drop("ts_ms")


def sessions_max_length(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = KEY_GAP_MS,
    max_length_ms: int = 25,
) -> DataFrame:
    """Sessionize by key with a maximum length, so continuously active keys still produce results.

    Returns:
        One row per session: ``rec_key``, ``start_ms``, ``last_ms``, ``n`` and ``ended_by``
        (``gap`` or ``length``).
    """
    return sessionize_with_max_length(
        _read_records(spark, data_dir), gap_ms, max_length_ms, ["rec_key"]
    )


def concurrent_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = KEY_GAP_MS
) -> DataFrame:
    """Count active, newly started and peak concurrent keyed sessions per second.

    Sessions are converted to +1/-1 deltas and pre-aggregated per millisecond, so each second's
    running total covers at most a thousand rows regardless of the number of sessions.

    Returns:
        One row per ``second_ms`` that overlaps a session: ``n_active``, ``n_started`` and
        ``peak``.
    """
    start = col("start_ms")
    end = col("end_ms")
    second = col("second_ms")
    seconds = sequence(floor_to(start, SECOND), end - 1, lit(SECOND))
    deltas = array(
        struct(greatest(start, second).alias("at_ms"), lit(1).alias("step")),
        struct(least(end, second + SECOND).alias("at_ms"), lit(-1).alias("step")),
    )
    is_increment = col("step") == 1
    deltas_by_ms = (
        sessionize(_read_records(spark, data_dir), gap_ms, ["rec_key"])
        .withColumn("second_ms", explode(seconds))
        .select("second_ms", "start_ms", inline(deltas))
        .groupBy("second_ms", "at_ms")
        .agg(
            count_if(is_increment).alias("n_active"),
            count_if(is_increment & (start >= second)).alias("n_started"),
            F.sum("step").alias("step"),
        )
    )
    concurrency = F.sum("step").over(Window.partitionBy("second_ms").orderBy("at_ms"))
    return (
        deltas_by_ms.withColumn("level", concurrency)
        .groupBy("second_ms")
        .agg(
            F.sum("n_active").alias("n_active"),
            F.sum("n_started").alias("n_started"),
            F.max("level").alias("peak"),
        )
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gaps_ms: Sequence[int] = CANDIDATE_GAPS_MS
) -> DataFrame:
    """Summarize the count, size and duration of keyed sessions for each candidate gap.

    Returns:
        One row per ``gap_ms``: ``n_sessions``, ``n_single`` (single-record sessions), ``max_n``
        (the largest session size) and ``mean_length_ms``.
    """
    sessions = sessionize_for_gaps(_read_records(spark, data_dir), gaps_ms, ["rec_key"])
    # Add a placeholder row per gap so every gap is reported even when the input is empty.
    gap_placeholders = spark.tvf.explode(lit(list(gaps_ms))).toDF("gap_ms")
    return (
        sessions.unionByName(gap_placeholders, allowMissingColumns=True)
        .groupBy("gap_ms")
        .agg(
            count("n").alias("n_sessions"),
            count_if(col("n") == 1).alias("n_single"),
            F.max("n").alias("max_n"),
            avg(col("end_ms") - col("start_ms")).alias("mean_length_ms"),
        )
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_records(ARRIVAL_LOG.read(spark, data_dir))
