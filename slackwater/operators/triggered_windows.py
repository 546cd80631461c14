"""Watermark-driven tumbling and sliding windows with early and late emissions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, greatest, lag, lead, lit, when

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, floor_to, saturating_add
from slackwater.functions.measures import (
    Measures,
    supports_partial_aggregation,
    measure_input_columns,
    merge_measures,
    with_count,
)
from slackwater.operators.triggers import (
    EARLY,
    LATE,
    ON_TIME,
    StepResult,
    Trigger,
    WindowOperator,
    with_emit_trigger,
)
from slackwater.operators.watermarks import WatermarkHistory
from slackwater.operators.windows import FixedWindows

# Grouping keys for a window's partial aggregates: the watermark at arrival, the seq of a late
# record, and the watermark at which a marker fires. Each is null where it cannot affect the output.
PARTIAL_AGG_KEYS = ["met_ms", "late_seq", "marker_ms"]


@dataclass(frozen=True, eq=False)
class TriggeredWindows(WindowOperator):
    """Fixed windows that evaluate lateness per window and emit according to a trigger.

    A record is dropped only from those of its windows that have expired when it arrives. Emissions
    have ``keys``, ``start_ms``, ``end_ms``, ``n``, the measures, ``n_new`` (records never emitted
    before), ``reason``, ``emit_seq`` and ``watermark_ms``.

    Records that always appear in the same emissions are pre-aggregated before the shuffle, so a hot
    key costs one row per watermark rather than per record, and just one per window with the default
    trigger.
    """

    windows: FixedWindows
    keys: Sequence[str] = ()
    measures: Measures = field(default_factory=dict)
    trigger: Trigger = Trigger()

    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        partial_aggs = self._accept(records, history)
        if held is not None:
            partial_aggs = partial_aggs.unionByName(held)
        if not supports_partial_aggregation(self.measures):
            partial_aggs = partial_aggs.repartition(*self.keys, "start_ms")
        partial_aggs = partial_aggs.groupBy(
            *self.keys, "start_ms", *PARTIAL_AGG_KEYS
        ).agg(*merge_measures(with_count(self.measures)))

        due_ms = col("due_ms")
        should_emit = (col("reason") == LATE) | (
            (due_ms > history.since) & (due_ms <= until)
        )
        emitted = with_emit_trigger(
            self._emissions(partial_aggs).filter(should_emit), history
        )
        # Clear late_seq so that late records still count towards the totals but do not fire again.
        next_state = partial_aggs.filter(self._expiry() > until).withColumn(
            "late_seq", _null_bigint()
        )
        return StepResult(emitted, next_state, partial_aggs)

    def late_records(self, records: DataFrame, history: WatermarkHistory) -> DataFrame:
        """Return each record with the ``start_ms`` of every window that expired before it arrived.

        ``watermark_ms`` is the watermark at arrival; ``lost_entirely`` is true if no window accepted
        the record.
        """
        arrival_watermark = col("met_ms")
        latest_start = floor_to(col("ts_ms"), self.windows.slide_ms)
        latest_expiry = saturating_add(
            latest_start, self.windows.size_ms - 1 + self.trigger.lateness_ms
        )
        return (
            self.windows.assign(
                history.stamp(records).filter(col("ts_ms") <= arrival_watermark)
            )
            .filter(self._expiry() <= arrival_watermark)
            .withColumn("lost_entirely", latest_expiry <= arrival_watermark)
            .withColumnRenamed("met_ms", "watermark_ms")
        )

    def _expiry(self) -> Column:
        return saturating_add(self.windows.last_instant(), self.trigger.lateness_ms)

    def _accept(self, records: DataFrame, history: WatermarkHistory) -> DataFrame:
        """Return one row per record for each window that accepts it."""
        arrival_watermark = col("met_ms")
        window_max_ts = self.windows.last_instant()
        is_late = arrival_watermark >= window_max_ts
        late_seq = (
            when(is_late, col("seq")) if self.trigger.lateness_ms else _null_bigint()
        )
        watermark_key = when(is_late, arrival_watermark)
        marker_due_ms = _null_bigint()
        if self.trigger.marker is not None:
            # A marker at the window's max timestamp fires as the window closes, so it is not early.
            marker_time = col(self.trigger.marker_time)
            fires_early = self.trigger.marker & ~is_late & (marker_time < window_max_ts)
            watermark_key = arrival_watermark
            marker_due_ms = when(
                fires_early,
                greatest(history.round_up(marker_time), arrival_watermark + 1),
            )
        return (
            self.windows.assign(history.stamp(records))
            .filter(self._expiry() > arrival_watermark)
            .select(
                *self.keys,
                "start_ms",
                watermark_key.alias("met_ms"),
                late_seq.alias("late_seq"),
                marker_due_ms.alias("marker_ms"),
                *measure_input_columns(with_count(self.measures)),
            )
        )

    def _emissions(self, partial_aggs: DataFrame) -> DataFrame:
        """Return every emission with its ``due_ms``, assuming no further records arrive."""
        window_max_ts = self.windows.last_instant()
        if self.trigger.marker is None and not self.trigger.lateness_ms:
            emissions = partial_aggs.withColumns(
                {"n_new": col("n"), "reason": lit(ON_TIME), "due_ms": window_max_ts}
            )
        else:
            count_order = Window.partitionBy(*self.keys, "start_ms").orderBy("n")
            emissions = self._snapshots(partial_aggs).withColumn(
                "n_new", col("n") - lag("n", default=0).over(count_order)
            )
        return emissions.select(
            *self.keys,
            "start_ms",
            self.windows.end().alias("end_ms"),
            *with_count(self.measures),
            "n_new",
            "reason",
            "due_ms",
            "late_seq",
        )

    def _snapshots(self, partial_aggs: DataFrame) -> DataFrame:
        """Return each window's running totals at every point where it emits.

        Partial aggregates and marker timers are ordered by watermark. A window emits after a
        partial aggregate that is late, directly precedes a timer, or is the last before it closes.
        """
        has_marker = col("marker_ms").isNotNull()
        timer_flags = when(has_marker, lit([False, True])).otherwise(lit([False]))
        is_timer = col("_is_alarm")
        timeline = partial_aggs.withColumn("_is_alarm", explode(timer_flags)).select(
            *self.keys,
            "start_ms",
            "_is_alarm",
            "late_seq",
            when(is_timer, col("marker_ms")).otherwise(col("met_ms")).alias("_at"),
            *(
                when(~is_timer, col(name)).alias(name)
                for name in with_count(self.measures)
            ),
        )

        timeline_order = Window.partitionBy(*self.keys, "start_ms").orderBy(
            "_at", is_timer.desc(), "late_seq"
        )
        is_late = col("late_seq").isNotNull()
        next_timer = lead(when(is_timer, col("_at"))).over(timeline_order)
        reason = (
            when(is_timer, None)
            .when(is_late, LATE)
            .when(next_timer.isNotNull(), EARLY)
            .when(lead(is_late, default=True).over(timeline_order), ON_TIME)
        )
        due_ms = coalesce(
            when(is_late, col("_at")), next_timer, self.windows.last_instant()
        )
        cumulative_frame = timeline_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return timeline.select(
            *self.keys,
            "start_ms",
            "late_seq",
            *merge_measures(with_count(self.measures), cumulative_frame),
            reason.alias("reason"),
            due_ms.alias("due_ms"),
        ).filter(col("reason").isNotNull())


def _null_bigint() -> Column:
    return lit(None).cast("bigint")
