"""Watermark-driven session windows with early and late emissions."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, saturating_add
from slackwater.functions.measures import Measures, measure_input_columns, with_count
from slackwater.operators.scan import scan_groups
from slackwater.operators.session_arrivals import to_arrivals
from slackwater.operators.session_members import (
    collect_session_members,
    build_member_lists,
)
from slackwater.operators.session_tracker import (
    MEMBERSHIP_SCHEMA,
    SESSION_SCHEMA,
    MembershipTracker,
    Session,
    SessionTracker,
)
from slackwater.operators.sessions import validate_gap, estimate_num_partitions
from slackwater.operators.stretches import SessionGroups, with_record_interval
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

# Event types in addition to EARLY, ON_TIME and LATE.
DROPPED = "dropped"
HELD = "held"

# Arrays are slow to send to Python, so the few restored sessions send theirs as JSON in ``progress``.
ARRIVAL_COLUMNS = ["met_ms", "seq", "start_ms", "end_ms", "n", "marker_ms", "progress"]
EVENT_SCHEMA = f"event string, due_ms bigint, seq bigint, {SESSION_SCHEMA}"
EMIT_TRIGGER_COLUMNS = ["emit_seq", "watermark_ms"]

# Once a session group has this many records, its late records are also worth pre-aggregating.
HEAVY_STRETCH = 5_000_000


@dataclass(frozen=True, eq=False)
class TriggeredSessions(WindowOperator):
    """Session windows that are built in arrival order and emit according to a trigger.

    A record opens ``[ts_ms, ts_ms + gap_ms)`` and merges with the unexpired sessions that it
    overlaps or touches. Lateness is evaluated after merging, so an open session can accept a record
    that is far behind the watermark. Expired sessions are evicted and never reopen, so one key's
    results can touch or overlap.

    Emissions have the columns of ``TriggeredWindows`` and two more. Since a session's bounds change
    between emissions, ``replaces`` lists the ``start_ms``, ``end_ms`` and ``n`` of the emissions
    that this one supersedes, and ``n_emissions`` counts all that included any of its records.

    Spark pre-aggregates the records into arrivals, splits each key into groups at its inactivity
    gaps, and sorts them. Processing is sequential only within a group, with only its unexpired
    sessions kept in state. Member lists stay in the JVM and are attached afterwards.
    """

    gap_ms: int
    keys: Sequence[str] = ()
    measures: Measures = field(default_factory=dict)
    trigger: Trigger = Trigger()

    def __post_init__(self) -> None:
        validate_gap(self.gap_ms)

    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        shared = events = self._track(records, history, until, held)
        events_with_triggers = _with_event_triggers(
            events.filter(col("event") != DROPPED), history
        )
        if self._lists:
            # The trigger lookup may shuffle, so it runs before the member lists are attached.
            shared = self._gather(events_with_triggers, records, history, held)
            events_with_triggers = events = build_member_lists(
                shared, self.keys, self._lists
            )
        emissions = events_with_triggers.filter(
            col("event").isin(EARLY, ON_TIME, LATE)
        ).select(
            *self.keys,
            "start_ms",
            "end_ms",
            "n",
            *self.measures,
            (col("n") - count_records("standing")).alias("n_new"),
            col("event").alias("reason"),
            col("standing").alias("replaces"),
            "n_emissions",
            *EMIT_TRIGGER_COLUMNS,
        )
        next_state = events.filter(col("event") == HELD).drop(
            "event", "due_ms", "seq", *EMIT_TRIGGER_COLUMNS
        )
        return StepResult(emissions, next_state, shared)

    def late_records(self, records: DataFrame, history: WatermarkHistory) -> DataFrame:
        """Return the records that arrived at or behind the watermark, with that ``watermark_ms``.

        A record's ``fate`` is ``kept`` if its own interval had not expired, ``saved`` if it had but
        the record merged into an unexpired session, and ``dropped`` otherwise.
        """
        dropped = (
            replace(self, measures={})
            .events(records, history)
            .filter(col("event") == DROPPED)
        )
        late = history.stamp(records).filter(col("ts_ms") <= col("met_ms"))
        outcome = when(~self._has_expired(), "kept").otherwise(
            coalesce("event", lit("saved"))
        )
        return (
            with_record_interval(late, self.gap_ms)
            .join(dropped.select("seq", "event"), "seq", "left")
            .select(
                *records.columns,
                col("met_ms").alias("watermark_ms"),
                outcome.alias("fate"),
            )
        )

    def events(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> DataFrame:
        """Return the emissions, the dropped records and the sessions still in state at ``until``.

        Rows have ``keys``, the ``EVENT_SCHEMA`` and the measures. Dropped records are reported only
        if no measure collects a member list.
        """
        events = self._track(records, history, until, held)
        if not self._lists:
            return events
        return build_member_lists(
            self._gather(events, records, history, held), self.keys, self._lists
        )

    @property
    def _lists(self) -> Measures:
        return {
            name: measure for name, measure in self.measures.items() if measure.is_list
        }

    def _gather(
        self,
        events: DataFrame,
        records: DataFrame,
        history: WatermarkHistory,
        held: DataFrame | None,
    ) -> DataFrame:
        """Return one row per session, with all of its ``events`` and members."""
        return collect_session_members(
            events,
            history.stamp(records),
            None if held is None else _restore_sessions(held, history),
            self.gap_ms,
            self.trigger.lateness_ms,
            self.keys,
            self._lists,
            estimate_num_partitions(records),
        )

    def _track(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int,
        held: DataFrame | None,
    ) -> DataFrame:
        """Compute the session events with all measures except the member lists."""
        scalar_measures = {
            name: measure
            for name, measure in self.measures.items()
            if not measure.is_list
        }
        interval_columns = [*self.keys, "start_ms", "end_ms"]
        intervals = with_record_interval(records, self.gap_ms).select(*interval_columns)
        if held is not None:
            intervals = intervals.unionByName(held.select(*interval_columns))
        session_groups = SessionGroups(intervals, self.gap_ms, self.keys)

        marker = self.trigger.marker
        marker_due_ms = history.round_up(col(self.trigger.marker_time))
        arrivals = to_arrivals(
            history.stamp(records),
            self.gap_ms,
            self.keys,
            with_count(scalar_measures),
            marker_ms=None if marker is None else when(marker, marker_due_ms),
            is_heavy=session_groups.heavy_keys(HEAVY_STRETCH),
        ).withColumn("progress", lit(None).cast("string"))
        if held is not None:
            # Restored sessions have a null seq, so they sort before late records they might accept.
            progress = to_json(F.struct("n_emissions", "markers", "standing"))
            restored = (
                _restore_sessions(held, history)
                .withColumn("progress", progress)
                .drop(*self._lists)
            )
            arrivals = arrivals.unionByName(restored, allowMissingColumns=True)

        combiners = [measure.combine for measure in scalar_measures.values()]
        has_member_lists = bool(self._lists)
        fields = (
            StructType.fromDDL(EVENT_SCHEMA).fields
            + arrivals.select(*scalar_measures).schema.fields
        )
        if has_member_lists:
            fields += StructType.fromDDL(MEMBERSHIP_SCHEMA).fields
        return scan_groups(
            session_groups.number(arrivals, self._place()),
            keys=["stretch", *self.keys],
            order=["met_ms", "seq", "start_ms"],
            columns=[*ARRIVAL_COLUMNS, *scalar_measures],
            scan=partial(
                _process_session_group,
                has_member_lists,
                self.trigger.lateness_ms,
                combiners,
                until,
            ),
            schema=StructType(fields),
        ).drop("stretch")

    def _has_expired(self) -> Column:
        return saturating_add(col("end_ms") - 1, self.trigger.lateness_ms) <= col(
            "met_ms"
        )

    def _place(self) -> Column:
        """Return the timestamp used to assign an arrival to a session group.

        An expired record can only be accepted by the session at the watermark's expiry cutoff, so
        it is routed there. This also reduces skew when many records share one invalid timestamp,
        such as those from unset clocks.
        """
        expiry_cutoff = saturating_add(col("met_ms") - self.trigger.lateness_ms, 1)
        return when(self._has_expired(), expiry_cutoff).otherwise(col("start_ms"))


def count_records(array_column: str) -> Column:
    """Count the records in a session's pending ``markers`` or ``standing`` emissions."""
    return aggregate(
        col(array_column)["n"], lit(0).cast("bigint"), lambda acc, n: acc + n
    )


def as_changelog(emissions: DataFrame) -> DataFrame:
    """Convert session emissions to ``add`` rows, plus a ``retract`` row for each superseded one.

    A retraction repeats the ``start_ms``, ``end_ms`` and ``n`` of the earlier emission. Its other
    columns are those of the emission that replaces it. The new column is ``change_type``.
    """
    versions = concat(array(F.struct("start_ms", "end_ms", "n")), "replaces")
    return (
        emissions.select("*", posexplode(versions).alias("_place", "_version"))
        .withColumns(
            {name: col("_version")[name] for name in ("start_ms", "end_ms", "n")}
        )
        .withColumn("change_type", when(col("_place") == 0, "add").otherwise("retract"))
        .drop("_place", "_version", "replaces")
    )


def _restore_sessions(held: DataFrame, history: WatermarkHistory) -> DataFrame:
    """Restore sessions from state as arrivals at the step's initial watermark."""
    return held.withColumn("met_ms", lit(history.since))


def _with_event_triggers(events: DataFrame, history: WatermarkHistory) -> DataFrame:
    """Add ``EMIT_TRIGGER_COLUMNS`` to all events; the values are meaningful only for emissions."""
    trigger_input = events.withColumns(
        {
            "reason": col("event"),
            "late_seq": col("seq"),
            "due_ms": coalesce("due_ms", "end_ms"),
            "_due_ms": col("due_ms"),
        }
    )
    return (
        with_emit_trigger(trigger_input, history)
        .drop("reason")
        .withColumnRenamed("_due_ms", "due_ms")
    )


def _process_session_group(
    lists_members: bool,
    lateness_ms: int,
    combiners: Sequence[Callable],
    until: int,
    _: tuple,
    arrivals: Iterator[tuple],
) -> Iterator[tuple]:
    """Process one session group's ``ARRIVAL_COLUMNS`` rows and yield ``EVENT_SCHEMA`` rows."""
    tracker = (MembershipTracker if lists_members else SessionTracker)(
        lateness_ms, combiners
    )
    for (
        arrival_watermark,
        seq,
        start_ms,
        end_ms,
        n,
        marker_ms,
        progress,
        *values,
    ) in arrivals:
        if progress:
            emission_state = json.loads(
                progress, object_hook=lambda struct: tuple(struct.values())
            )
        else:
            emission_state = 0, [] if marker_ms is None else [(marker_ms, n)], []
        arrival = Session(start_ms, end_ms, n, *emission_state, *values)
        tracker.advance(arrival_watermark)
        if not tracker.add(arrival, seq) and not lists_members:
            yield DROPPED, arrival_watermark, seq, *arrival.fields()
        while tracker.emissions:
            yield tracker.emissions.pop()
    tracker.advance(until)
    tracker.report_unexpired(HELD)
    yield from tracker.emissions
