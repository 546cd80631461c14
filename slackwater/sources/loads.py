"""Deduplication of replayed rows across incremental loads, which are expected in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, from_json, lit, when

# The inclusive ``seq`` range of each applied load, oldest first.
AppliedRanges = Sequence[Sequence[int]]

# Older loads are evicted from the history, so replaying one raises instead of being ignored.
MAX_TRACKED_LOADS = 1_000


def deduplicate_load(
    df: DataFrame, applied: AppliedRanges
) -> tuple[DataFrame, AppliedRanges]:
    """Return the rows of ``df`` newer than all ``applied`` ranges, and the updated ranges.

    Rows within an applied range are replays and are dropped. Any other row older than the latest
    load is out of order and raises ``ValueError`` to prevent silent data loss.
    """
    seq = col("seq")
    is_new = seq > applied[-1][1] if applied else lit(True)
    ranges = from_json(
        lit(str([list(bounds) for bounds in applied])), "array<array<bigint>>"
    )
    is_replayed = exists(ranges, lambda bounds: seq.between(bounds[0], bounds[1]))
    new_seq = when(is_new, seq)
    late_seq = when(~is_new & ~is_replayed, seq)
    min_seq, max_seq, min_late_seq = df.agg(
        F.min(new_seq), F.max(new_seq), F.min(late_seq)
    ).first()
    if min_late_seq is not None:
        raise ValueError(
            f"seq {min_late_seq} is out of order: seq {applied[-1][1]} is already loaded"
        )
    if min_seq is not None:
        applied = [*applied, [min_seq, max_seq]][-MAX_TRACKED_LOADS:]
    return df.filter(is_new), applied
