"""Batch sessionization over complete data, independent of arrival order and watermarks.

Each record covers ``[ts_ms, ts_ms + gap)``, and a key's overlapping or adjacent intervals form one
session. Records are split into time buckets (``_slab``) and sessionized per key and bucket. Partial
sessions at bucket boundaries are then merged by key, with at most two fixed-width rows per bucket,
so that step scales with a key's duration and not its record count. Member lists bypass it: they are
joined to the final session bounds and collected per session.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    session_window,
    struct,
    timestamp_millis,
    try_element_at,
    when,
    xxhash64,
)

from slackwater.functions.event_time import SECOND, saturating_add, period_index
from slackwater.functions.keys import null_safe_join_key
from slackwater.functions.measures import (
    Measures,
    supports_partial_aggregation,
    measured,
    merge_measures,
    total,
    with_count,
)
from slackwater.operators.ordered import RangePartitioner
from slackwater.session import get_shuffle_partitions

SLAB_MS = 10 * SECOND

# Maximum number of records per key and time bucket for a single task to rank.
MAX_RECORDS_PER_SLAB = 500_000
# Target number of records for one task to sort, even if few shuffle partitions are configured.
RECORDS_PER_TASK = 1_000_000


def sessionize(
    records: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Return one row per session: ``keys``, ``start_ms``, ``end_ms``, ``n`` and the measures."""
    validate_gap(gap_ms)
    measures = with_count(measures)
    if not supports_partial_aggregation(measures):
        bounds_df = sessionize(records, gap_ms, keys)
        return _group_by_session(records, "ts_ms", bounds_df, gap_ms, keys).agg(
            *measured(measures)
        )
    partials_df = _build_partial_sessions(records, gap_ms, keys, measures)
    return _merge_boundary_sessions(
        partials_df, _is_at_bucket_boundary(gap_ms), keys, measures
    )


def sessionize_for_gaps(
    records: DataFrame, gaps_ms: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Sessionize for each of several gaps, identified by the ``gap_ms`` output column.

    Each time bucket is shuffled and sorted once, and the number of tasks scales with the records.
    Each distinct timestamp holds its session start for every gap. Rows are exploded per gap only
    after that sort, where a session ends, so no task holds a row per timestamp and gap.
    """
    validate_gap(min(gaps_ms))
    time_window = Window.partitionBy("_slab", *keys).orderBy("ts_ms")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    event_time = col("ts_ms")
    running_count = col("_n_so_far")

    def build_running_session(gap_ms: int) -> Column:
        is_session_start = isnull("_previous") | (
            event_time > saturating_add(col("_previous"), gap_ms)
        )
        return struct(
            lit(gap_ms).cast("bigint").alias("gap_ms"),
            F.max(when(is_session_start, event_time))
            .over(running_window)
            .alias("start_ms"),
            _record_end_ms(gap_ms).alias("end_ms"),
            (
                running_count
                - F.max(when(is_session_start, running_count - col("n"))).over(
                    running_window
                )
            ).alias("n"),
        )

    partials_df = (
        _with_time_bucket(count_by_event_time(records, keys))
        .repartition(estimate_num_partitions(records), "_slab", *keys)
        .withColumns(
            {
                "_previous": lag(event_time).over(time_window),
                "_next": lead(event_time).over(time_window),
                "_n_so_far": F.sum("n").over(running_window),
            }
        )
        .withColumn(
            "_by_gap", array(*map(build_running_session, dict.fromkeys(gaps_ms)))
        )
        .select(*keys, "_slab", "_next", inline("_by_gap"))
        .filter(isnull("_next") | (col("_next") > col("end_ms")))
    )
    return _merge_boundary_sessions(
        partials_df,
        _is_at_bucket_boundary(col("gap_ms")),
        [*keys, "gap_ms"],
        with_count(None),
    )


def estimate_num_partitions(records: DataFrame) -> int:
    """Return a partition count that bounds the records per partition. Triggers a count."""
    min_partitions = math.ceil(records.count() / RECORDS_PER_TASK)
    return max(get_shuffle_partitions(records.sparkSession), min_partitions)


def count_by_event_time(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the records per key and event time, as ``n``."""
    return records.groupBy(*keys, "ts_ms").agg(count("*").alias("n"))


def merge_sessions(
    sessions_df: DataFrame,
    gap_ms: int,
    keys: Sequence[str] = (),
    measures: Measures | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent sessions, such as stored ones and those of new records."""
    measures = with_count(measures)
    if not supports_partial_aggregation(measures):
        bounds_df = merge_sessions(sessions_df, gap_ms, keys)
        return _group_by_session(sessions_df, "start_ms", bounds_df, gap_ms, keys).agg(
            *merge_measures(measures)
        )
    bucket_ms = max(SLAB_MS, 64 * gap_ms)
    first_bucket, last_bucket = (
        period_index(col(bound), bucket_ms) for bound in ("start_ms", "end_ms")
    )
    # A session is replicated to every bucket it spans, but its measures count only in the first.
    exploded_df = sessions_df.withColumn(
        "_slab", explode(sequence(first_bucket, last_bucket))
    ).withColumns(
        {name: when(col("_slab") == first_bucket, col(name)) for name in measures}
    )
    partials_df = _merge_intervals(exploded_df, [*keys, "_slab"], measures)
    return _merge_boundary_sessions(
        partials_df, first_bucket != last_bucket, keys, measures
    )


def assign_sessions(
    records: DataFrame, gap_ms: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the ``start_ms``, ``end_ms`` and size ``n`` of each record's session.

    ``member_no`` is the record's 1-based position in the session, ordered by ``ts_ms`` and ``seq``.

    If any time bucket is too large for one task, records are first counted by timestamp and ``seq``
    range. Sessions are assigned to those groups, and each record is ranked only within its group.
    """
    bucket_sizes_df = _with_time_bucket(records).groupBy("_slab", *keys).count()
    if (bucket_sizes_df.agg(F.max("count")).first()[0] or 0) <= MAX_RECORDS_PER_SLAB:
        return _assign_sessions_by_bucket(
            records, gap_ms, keys, tiebreak="seq", size=lit(1)
        )

    ranged_df = RangePartitioner(records, "seq").number(records, "seq", "_range")
    group_cols = ["ts_ms", "_range", *keys]
    group_sizes_df = ranged_df.groupBy(*group_cols).agg(count("*").alias("_size"))
    assignments_df = _assign_sessions_by_bucket(
        group_sizes_df, gap_ms, keys, tiebreak="_range", size=col("_size")
    )
    join_keys = null_safe_join_key(group_cols)
    offset_in_group = (
        row_number().over(Window.partitionBy(*join_keys).orderBy("seq")) - 1
    )
    return (
        ranged_df.withColumns(join_keys)
        .join(
            assignments_df.withColumns(join_keys).drop(*group_cols, "_size"),
            list(join_keys),
        )
        .withColumn("member_no", col("member_no") + offset_in_group)
        .drop("_range", *join_keys)
    )


def with_session_start(
    records: DataFrame, gap_ms: int, group_cols: Sequence[str]
) -> DataFrame:
    """Add each record's session ``start_ms`` within its group. A single task sorts each group."""
    validate_gap(gap_ms)
    time_window = Window.partitionBy(*group_cols).orderBy("ts_ms")
    continues_session = col("ts_ms") <= lag(_record_end_ms(gap_ms)).over(time_window)
    new_session_start = when(continues_session, None).otherwise(col("ts_ms"))
    return records.withColumn("start_ms", F.max(new_session_start).over(time_window))


def validate_gap(gap_ms: int) -> None:
    """Reject a non-positive gap, which would leave a record outside its own session."""
    if gap_ms <= 0:
        raise ValueError("a session gap must be positive")


def _record_end_ms(gap_ms: int) -> Column:
    return saturating_add(col("ts_ms"), gap_ms)


def _with_time_bucket(records: DataFrame) -> DataFrame:
    return records.withColumn("_slab", period_index(col("ts_ms"), SLAB_MS))


def _build_partial_sessions(
    records: DataFrame, gap_ms: int, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Sessionize within each time bucket, using offsets from its start to avoid overflow."""
    bucketed_df = _with_time_bucket(records)
    offset = timestamp_millis(pmod("ts_ms", lit(SLAB_MS)))
    return (
        bucketed_df.groupBy(
            "_slab", *keys, session_window(offset, f"{gap_ms} milliseconds")
        )
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max(_record_end_ms(gap_ms)).alias("end_ms"),
            *measured(measures),
        )
        .drop("session_window")
    )


def _group_by_session(
    df: DataFrame,
    time_col: str,
    sessions_df: DataFrame,
    gap_ms: int,
    keys: Sequence[str],
) -> GroupedData:
    """Group rows by ``keys`` and the bounds of the session that contains their ``time_col``.

    The range join uses gap-sized time bins, each of which overlaps at most two sessions per key.
    """
    first_bin, last_bin, row_bin = (
        period_index(col(name), gap_ms) for name in ("start_ms", "end_ms", time_col)
    )
    join_keys = null_safe_join_key(["_cell", *keys])
    session_bins_df = (
        sessions_df.withColumn("_cell", explode(sequence(first_bin, last_bin)))
        .withColumns(join_keys)
        .select(*join_keys, struct("start_ms", "end_ms").alias("_session"))
    )
    start, end = (
        col("_session")[bound].alias(bound) for bound in ("start_ms", "end_ms")
    )
    joined_df = (
        df.withColumn("_cell", row_bin)
        .withColumns(join_keys)
        .join(session_bins_df, list(join_keys))
    )
    return joined_df.filter(col(time_col).between(start, end)).groupBy(
        *keys, start, end
    )


def _is_at_bucket_boundary(gap: Column | int) -> Column:
    """Return whether a partial session could merge with one in another time bucket."""
    if isinstance(gap, int) and gap >= SLAB_MS:
        return lit(True)
    is_near_start = pmod("start_ms", lit(SLAB_MS)) < gap
    return is_near_start | (period_index(col("end_ms"), SLAB_MS) > col("_slab"))


def _merge_boundary_sessions(
    partials_df: DataFrame,
    is_at_boundary: Column,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Merge each key's partial sessions at bucket boundaries, at most two per bucket.

    The others are already complete and pass through without another shuffle, sort or aggregation.
    """
    # A non-nullable predicate pushes no filter below either branch, so both reuse the same shuffle.
    is_at_boundary = coalesce(is_at_boundary, lit(True))
    merged_df = _merge_intervals(partials_df.filter(is_at_boundary), keys, measures)
    return merged_df.unionByName(
        partials_df.filter(~is_at_boundary).select(*merged_df.columns)
    )


def _assign_overlap_groups(
    intervals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``_chain``, an ID shared by overlapping or adjacent intervals within a group."""
    start_window = Window.partitionBy(*group_cols).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_group = coalesce(col("start_ms") > prev_max_end, lit(True))
    return intervals_df.withColumn(
        "_chain", F.sum(is_new_group.cast("int")).over(start_window)
    )


def _merge_intervals(
    intervals_df: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    return (
        _assign_overlap_groups(intervals_df, group_cols)
        .groupBy(*group_cols, "_chain")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *merge_measures(measures),
        )
        .drop("_chain")
    )


def _assign_sessions_by_bucket(
    df: DataFrame, gap_ms: int, keys: Sequence[str], tiebreak: str, size: Column
) -> DataFrame:
    """Assign sessions to rows of ``size`` records each; ``member_no`` is the first record's."""
    # Unlike a null-safe join on the keys, a join on their hash can reuse this partitioning.
    bucketed_df = (
        _with_time_bucket(df)
        .withColumn("_hash", xxhash64("_slab", *keys))
        .repartition("_hash")
    )
    bucket_cols = ["_hash", "_slab", *keys]
    partial_window = Window.partitionBy(*bucket_cols, "start_ms").orderBy(
        "ts_ms", tiebreak
    )
    full_window = partial_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = partial_window.rowsBetween(Window.unboundedPreceding, -1)
    assigned_df = with_session_start(bucketed_df, gap_ms, bucket_cols).withColumns(
        {
            "end_ms": F.max(_record_end_ms(gap_ms)).over(full_window),
            "n": F.sum(size).over(full_window),
            "member_no": coalesce(F.sum(size).over(preceding_window), lit(0)) + 1,
        }
    )

    merged_session = try_element_at("_stitched", struct(*keys, "start_ms"))
    return assigned_df.join(
        _build_cross_bucket_session_map(df, gap_ms, keys, size), "_hash", "left"
    ).select(
        *df.columns,
        *(
            coalesce(merged_session[name], name).alias(name)
            for name in ("start_ms", "end_ms", "n")
        ),
        (col("member_no") + coalesce(merged_session["n_before"], lit(0))).alias(
            "member_no"
        ),
    )


def _build_cross_bucket_session_map(
    df: DataFrame, gap_ms: int, keys: Sequence[str], size: Column
) -> DataFrame:
    """Build a per-bucket map from partial to merged session, for sessions that span buckets."""
    boundary_df = _build_partial_sessions(df, gap_ms, keys, {"n": total(size)}).filter(
        _is_at_bucket_boundary(gap_ms)
    )
    running_window = Window.partitionBy(*keys, "_chain").orderBy("start_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_session = struct(
        F.min("start_ms").over(full_window).alias("start_ms"),
        F.max("end_ms").over(full_window).alias("end_ms"),
        F.sum("n").over(full_window).alias("n"),
        (F.sum("n").over(running_window) - col("n")).alias("n_before"),
    )
    map_entry = struct(struct(*keys, "start_ms"), "_session")
    return (
        _assign_overlap_groups(boundary_df, keys)
        .withColumn("_session", merged_session)
        .filter(col("_session.n") > col("n"))
        .groupBy(xxhash64("_slab", *keys).alias("_hash"))
        .agg(map_from_entries(collect_list(map_entry)).alias("_stitched"))
    )
