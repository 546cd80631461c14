"""Split each key's records into groups without splitting any session.

Some session logic is sequential, such as whether one late record allows another to be accepted.
These dependencies never cross the boundary of a complete session, so each key can be split at its
inactivity gaps and the resulting groups processed in parallel.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from slackwater.functions.event_time import saturating_add, period_index
from slackwater.operators.reuse import collect_if_small, checkpoint_to_storage
from slackwater.operators.scan import scan_groups
from slackwater.operators.sessions import (
    validate_gap,
    count_by_event_time,
    merge_sessions,
)

# Keys with at most this many records are too small to be worth splitting.
MAX_UNCUT_SPANS = 50_000
# Small sessions within one time bucket of this many gaps share a group and need no lookup entry.
GAPS_PER_CUT = 251
MIN_LISTED_SPANS = 50

# About 10 MB, matching Spark's broadcast join threshold. Larger lookup tables use a shuffle join.
MAX_BROADCAST_SESSIONS = 250_000
# If more keys than this need skew handling, apply it to all keys.
MAX_LISTED_KEYS = 1_000


def with_record_interval(records: DataFrame, gap_ms: int) -> DataFrame:
    """Add each record's initial session interval, ``[start_ms, end_ms)``."""
    event_time = col("ts_ms")
    return records.withColumns(
        {"start_ms": event_time, "end_ms": saturating_add(event_time, gap_ms)}
    )


class SessionGroups:
    """Assigns each key's complete sessions to groups, using only interval bounds.

    Each session gets its own group, unless its key has few records or the session is small and
    fits in one time bucket. A continuous session stays in one group regardless of its length.

    Args:
        intervals: The intervals that must not be split, with ``keys``, ``start_ms`` and ``end_ms``.
        gap_ms: The session gap. Every interval is at least this long.
        keys: The session keys.
    """

    def __init__(self, intervals: DataFrame, gap_ms: int, keys: Sequence[str]):
        validate_gap(gap_ms)
        self._slab_ms = gap_ms * GAPS_PER_CUT
        # Hash the keys to a fixed width. A collision can only cause a missed split point.
        self._key = xxhash64(*keys) if keys else lit(0).cast("bigint")
        self._is_cut, self._listed = lit(True), None
        if keys:
            key_counts = intervals.groupBy(self._key.alias("_key")).count()
            self._is_cut = self._among(
                key_counts.filter(col("count") > MAX_UNCUT_SPANS)
            )
        if self._is_cut is None:
            return
        session_lookup = self._listed_sessions(intervals.filter(self._is_cut), gap_ms)
        self._small = collect_if_small(session_lookup, MAX_BROADCAST_SESSIONS)
        if self._small is None:
            self._listed = checkpoint_to_storage(session_lookup, "stretches")
        else:
            self._listed = broadcast(
                intervals.sparkSession.createDataFrame(self._small)
            )

    def number(self, df: DataFrame, timestamp: Column) -> DataFrame:
        """Add the group ID ``stretch``, shared by rows whose ``timestamp`` is in the same session."""
        if self._listed is None:
            return df.withColumn("stretch", lit(0))
        bucket = period_index(timestamp, self._slab_ms)
        join_condition = (
            (col("_key") == self._key)
            & (col("_slab") == bucket)
            & timestamp.between(col("_from"), col("_to"))
        )
        group_id = (
            when(self._is_cut, coalesce("_from", bucket)).otherwise(0).alias("stretch")
        )
        return df.join(self._listed, join_condition, "left").select(
            *df.columns, group_id
        )

    def heavy_keys(self, min_size: int) -> Column | None:
        """Return a filter for split keys with a group of at least ``min_size`` intervals, or None."""
        if self._listed is None:
            return None
        if (
            self._small is not None
            and self._small["_n"].to_numpy().max(initial=-1) < min_size
        ):
            return None
        return self._among(self._listed.filter(col("_n") >= min_size))

    def _among(self, df: DataFrame) -> Column | None:
        """Return a filter matching at least every ``_key`` in ``df``, or None if it is empty."""
        distinct_keys = collect_if_small(df.select("_key").distinct(), MAX_LISTED_KEYS)
        if distinct_keys is None:
            return lit(True)
        return (
            self._key.isin(distinct_keys["_key"].to_pylist())
            if distinct_keys.num_rows
            else None
        )

    def _listed_sessions(self, intervals: DataFrame, gap_ms: int) -> DataFrame:
        """Return the sessions that get their own group, with one row per time bucket they span."""
        partial_aggs = intervals.groupBy(
            self._key.alias("_key"), period_index(col("start_ms"), gap_ms)
        ).agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.count("*").alias("n"),
        )
        first_bucket, last_bucket = (
            period_index(col(bound), self._slab_ms) for bound in ("start_ms", "end_ms")
        )
        return (
            merge_sessions(partial_aggs, gap_ms, ["_key"])
            .filter((first_bucket < last_bucket) | (col("n") >= MIN_LISTED_SPANS))
            .select(
                "_key",
                explode(sequence(first_bucket, last_bucket)),
                "start_ms",
                "end_ms",
                "n",
            )
            .toDF("_key", "_slab", "_from", "_to", "_n")
        )


def sessionize_with_max_length(
    records: DataFrame, gap_ms: int, max_length_ms: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Group records into sessions by inactivity gap and maximum length.

    A record ``max_length_ms`` or more after the session's start begins a new session.

    Returns ``keys``, the first and last event time as ``start_ms`` and ``last_ms``, ``n``, and
    ``ended_by``: ``length`` if the next record is within the gap, else ``gap``. Each split depends
    on the previous one, so each group is scanned in order, with at most one row per millisecond.
    """

    def split_sessions(_: tuple, time_counts: Iterator[tuple]) -> Iterator[tuple]:
        start_ms, record_count = next(time_counts)
        last_ms = start_ms
        for ts_ms, count in time_counts:
            if ts_ms - last_ms > gap_ms or ts_ms - start_ms >= max_length_ms:
                yield start_ms, last_ms, record_count, (
                    "gap" if ts_ms - last_ms > gap_ms else "length"
                )
                start_ms, record_count = ts_ms, 0
            last_ms = ts_ms
            record_count += count
        yield start_ms, last_ms, record_count, "gap"

    session_groups = SessionGroups(with_record_interval(records, gap_ms), gap_ms, keys)
    return scan_groups(
        session_groups.number(count_by_event_time(records, keys), col("ts_ms")),
        keys=["stretch", *keys],
        order=["ts_ms"],
        columns=["ts_ms", "n"],
        scan=split_sessions,
        schema="start_ms bigint, last_ms bigint, n bigint, ended_by string",
    ).drop("stretch")
