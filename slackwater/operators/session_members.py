"""Collect the member lists of triggered sessions in the JVM.

Members are never passed to the tracker. It reports each session's final state in enough detail for
a join to find its records: those within its bounds, except any that were dropped or belong to a
session that had already expired. A session's records and events are collected into one row, and
each event's lists are filtered from that row after the last shuffle. The number of times a record
is shuffled is therefore independent of how often its session emits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sign,
    struct,
    try_subtract,
    when,
)

from slackwater.functions.event_time import saturating_add, period_index
from slackwater.functions.keys import null_safe_join_key
from slackwater.functions.measures import Measures
from slackwater.operators.stretches import with_record_interval
from slackwater.operators.triggers import LATE

# Members join sessions on time bins this many gaps wide, which avoids skew from very long sessions.
GAPS_PER_CELL = 16

_MEMBERSHIP_COLUMNS = ["final_start_ms", "expired_ms", "passed_over"]


def collect_session_members(
    events_df: DataFrame,
    watermarked_df: DataFrame,
    state_df: DataFrame | None,
    gap_ms: int,
    lateness_ms: int,
    keys: Sequence[str],
    list_measures: Measures,
    n_partitions: int,
) -> DataFrame:
    """Return one row per ``MembershipTracker`` session, with all of its events and members.

    ``watermarked_df`` holds the records with their ``met_ms``. They are shuffled unchanged, and
    ``list_measures`` are evaluated only after they are joined to their session. Each session in
    ``state_df``, carried over from an earlier step, is treated as one member with no ``seq``.
    """
    members_df = watermarked_df
    member_end = saturating_add(col("ts_ms"), gap_ms)
    list_values = {name: measure.value for name, measure in list_measures.items()}
    if state_df is not None:
        state = col("_held")
        restored_df = state_df.select(
            *keys,
            "met_ms",
            col("start_ms").alias("ts_ms"),
            struct("end_ms", *list_measures).alias("_held"),
        )
        members_df = members_df.unionByName(restored_df, allowMissingColumns=True)
        member_end = coalesce(state["end_ms"], member_end)
        list_values = {
            name: when(state.isNull(), list_values[name]).otherwise(state[name])
            for name in list_measures
        }

    # The session that accepted a member had not expired, which gives a lower bound on its end.
    min_session_end = greatest(
        member_end, try_subtract(saturating_add(col("met_ms"), 2), lit(lateness_ms))
    )
    assigned_df = _assign_members_to_sessions(
        events_df,
        members_df,
        min_session_end,
        gap_ms * GAPS_PER_CELL,
        keys,
        n_partitions,
    )
    values_struct = struct(*(value.alias(name) for name, value in list_values.items()))
    member = when(
        isnotnull("ts_ms"),
        struct("ts_ms", "met_ms", "seq", values_struct.alias("parts")),
    )
    return (
        with_record_interval(
            assigned_df.repartition(n_partitions, "_session", *keys), gap_ms
        )
        .groupBy("_session", *keys)
        .agg(
            collect_list("_event").alias("_events"),
            collect_list(member).alias("_members"),
        )
        .drop("_session")
    )


def build_member_lists(
    sessions_df: DataFrame, keys: Sequence[str], list_measures: Measures
) -> DataFrame:
    """Explode collected sessions to one row per event, with ``list_measures`` as of that event."""

    def is_member_at_event(member: Column) -> Column:
        arrived_before_event = when(
            col("event") == LATE, member["seq"] <= col("seq")
        ).otherwise(col("due_ms").isNull() | (member["met_ms"] < col("due_ms")))
        is_in_bounds = member["ts_ms"].between(col("start_ms"), col("end_ms"))
        return is_in_bounds & (member["seq"].isNull() | arrived_before_event)

    # Sorting here also makes Spark output one event at a time. A plain ``inline`` is compiled to
    # code that buffers all of a session's events, each with its own copy of the members.
    sorted_events = array_sort(
        "_events", lambda left, right: sign(left["n"] - right["n"]).cast("int")
    )
    list_values = col("_members")["parts"]
    return (
        sessions_df.select(*keys, inline(sorted_events), "_members")
        .withColumn("_members", F.filter("_members", is_member_at_event))
        .withColumns(
            {name: flatten(array_compact(list_values[name])) for name in list_measures}
        )
        .drop("_members")
    )


def _assign_members_to_sessions(
    events_df: DataFrame,
    members_df: DataFrame,
    min_session_end: Column,
    bin_ms: int,
    keys: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Return a row for each member and each ``_event``, with the ``_session`` it belongs to.

    One event per session is exploded by time bin and joined to the members. The events themselves
    pass through the same left join unmatched, so that the tracker runs only once.
    """
    first_bin, last_bin = (
        period_index(col(bound), bin_ms) for bound in ("final_start_ms", "final_end_ms")
    )
    bins = concat(array(last_bin), coalesce(sequence(first_bin, last_bin), array()))
    is_lookup_row = col("_place") > 0
    join_keys = null_safe_join_key(["_cell", *keys])
    event = struct(*events_df.drop(*keys, *_MEMBERSHIP_COLUMNS, "final_end_ms").columns)
    keyed_events_df = events_df.select(
        "*", posexplode(bins).alias("_place", "_cell")
    ).select(
        *keys,
        col("final_end_ms").alias("_session"),
        when(~is_lookup_row, event).alias("_event"),
        when(is_lookup_row, struct(*_MEMBERSHIP_COLUMNS)).alias("_bounds"),
        join_keys["_join_hash"].alias("_wanted_hash"),
        when(is_lookup_row, join_keys["_join_key"]).alias("_wanted_key"),
    )
    keyed_members_df = (
        members_df.withColumn("_cell", period_index(min_session_end, bin_ms))
        .withColumns(join_keys)
        .drop("_cell", *keys)
        .repartition(n_partitions, *join_keys)
    )
    join_condition = (
        (col("_wanted_hash") == col("_join_hash"))
        & (col("_wanted_key") == col("_join_key"))
        & (col("ts_ms") >= col("_bounds.final_start_ms"))
        & (min_session_end <= col("_session"))
        & (min_session_end > col("_bounds.expired_ms"))
        & (isnull("seq") | ~array_contains("_bounds.passed_over", col("seq")))
    )
    return keyed_events_df.repartition(
        n_partitions, "_wanted_hash", "_wanted_key"
    ).join(keyed_members_df, join_condition, "left")
