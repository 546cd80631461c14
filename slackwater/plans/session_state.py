"""Profile the state size of a streaming session job from a stored log, for capacity planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from slackwater.defaults import KEY_GAP_MS
from slackwater.functions.event_time import MAX_TIMESTAMP_MS
from slackwater.functions.measures import total
from slackwater.operators.ordered import RangePartitioner, with_running_aggregates
from slackwater.operators.reuse import checkpoint_to_storage
from slackwater.operators.triggered_sessions import TriggeredSessions, as_changelog
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy, WatermarkHistory
from slackwater.sources.feeds import is_watermark, timed_records
from slackwater.sources.tables import ARRIVAL_LOG

# Maps each state metric to its delta columns: (added before a watermark advance, evicted by it).
STATE_METRICS = {
    "n_open": ("n_opened", "n_closed"),
    "n_keys": ("n_entered", "n_left"),
    "n_held": ("n_taken", "n_freed"),
}


def session_state_profile(
    spark: SparkSession, data_dir: str, gap_ms: int = KEY_GAP_MS
) -> DataFrame:
    """Measure keyed session state just before each watermark advance and how much it evicts.

    Returns:
        One row per advance, with its ``watermark_ms`` and ``seq`` (both null at the end of input),
        the counts of open sessions (``n_open``), their keys (``n_keys``) and records (``n_held``),
        and the counts of evicted sessions (``n_closed``) and records (``n_freed``).
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    history = SourceWatermarkPolicy().history(log)
    deltas = checkpoint_to_storage(
        _compute_state_deltas(timed_records(log), history, gap_ms), "state-changes"
    )
    ranges = RangePartitioner(deltas, "rise")

    net_opened = col("n_opened") - col("n_closed")
    open_before = zeroifnull("open_before")
    is_open = open_before + col("n_opened") > 0
    by_key = with_running_aggregates(
        deltas, "rise", {"open_before": total(net_opened)}, ["rec_key"], ranges=ranges
    )
    by_key = by_key.withColumns(
        {
            "n_entered": (is_open & (open_before == 0)).cast("bigint"),
            "n_left": (is_open & (open_before + net_opened == 0)).cast("bigint"),
        }
    )

    delta_sums = [
        zeroifnull(F.sum(name)).alias(name)
        for pair in STATE_METRICS.values()
        for name in pair
    ]
    by_advance = (
        by_key.unionByName(_rises(log, history), allowMissingColumns=True)
        .groupBy("rise")
        .agg(
            F.max("watermark_ms").alias("watermark_ms"),
            F.max("emit_seq").alias("seq"),
            *delta_sums
        )
    )
    measures = {
        metric: total(col(added) - col(evicted))
        for metric, (added, evicted) in STATE_METRICS.items()
    }
    metric_cols = (
        (zeroifnull(metric) + col(added)).alias(metric)
        for metric, (added, _) in STATE_METRICS.items()
    )
    totals = with_running_aggregates(
        checkpoint_to_storage(by_advance, "state-flows"),
        "rise",
        measures,
        ranges=ranges,
    )
    return totals.select("watermark_ms", "seq", *metric_cols, "n_closed", "n_freed")


def _rise() -> Column:
    return coalesce("watermark_ms", lit(MAX_TIMESTAMP_MS))


def _rises(log: DataFrame, history: WatermarkHistory) -> DataFrame:
    """Return every watermark advance, including the end of input. May contain duplicates."""
    source_watermarks = (
        log.filter(is_watermark()).select(col("ts_ms").alias("due_ms")).dropna()
    )
    advances = history.release(source_watermarks).select("emit_seq", "watermark_ms")
    end_of_input = log.sparkSession.range(1).select()
    return advances.unionByName(end_of_input, allowMissingColumns=True).withColumn(
        "rise", _rise()
    )


def _compute_state_deltas(
    records: DataFrame, history: WatermarkHistory, gap_ms: int
) -> DataFrame:
    """Count the sessions and records added and evicted per key and watermark advance (``rise``).

    A session is emitted at each advance that follows a change. Each version counts as opened at
    that advance and as closed when the watermark reaches its end. Retracting a superseded version
    cancels both counts.
    """
    on_every_change = Trigger(marker=lit(True), marker_time="met_ms")
    sessions = TriggeredSessions(gap_ms, ["rec_key"], trigger=on_every_change)
    sign = when(col("change_type") == "add", 1).otherwise(-1)
    versions = as_changelog(sessions.advance(records, history).emitted).select(
        "rec_key",
        sign.alias("sessions"),
        (sign * col("n")).alias("records"),
        _rise().alias("reported"),
        (col("end_ms") - 1).alias("due_ms"),
    )
    open_close_events = posexplode(array("reported", _rise())).alias("closes", "rise")
    close_flag = col("closes")
    open_flag = 1 - col("closes")
    return (
        history.release(versions)
        .select("rec_key", "sessions", "records", open_close_events)
        .groupBy("rec_key", "rise")
        .agg(
            F.sum(open_flag * col("sessions")).alias("n_opened"),
            F.sum(open_flag * col("records")).alias("n_taken"),
            F.sum(close_flag * col("sessions")).alias("n_closed"),
            F.sum(close_flag * col("records")).alias("n_freed"),
        )
    )
