"""Pre-aggregate a feed's records into as few session arrivals as their order allows.

An *arrival* is a partial session that is merged into its key's sessions in one step. Order matters
in only two ways: an earlier record may keep a late one from being dropped, and an early result must
not include records that arrived after it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, struct, when

from slackwater.functions.event_time import saturating_add, period_index
from slackwater.functions.measures import (
    Measures,
    measure_input_columns,
    merge_measures,
)
from slackwater.operators.sessions import sessionize
from slackwater.operators.stretches import GAPS_PER_CUT, with_record_interval


def to_arrivals(
    watermarked_df: DataFrame,
    gap_ms: int,
    keys: Sequence[str],
    measures: Measures,
    marker_ms: Column | None,
    is_heavy: Column | None,
) -> DataFrame:
    """Return arrivals with their keys, bounds, measures, ``met_ms``, ``seq`` and ``marker_ms``.

    Records ahead of the watermark are aggregated by gap-sized time bin and need no ``seq``. Those
    just behind it are aggregated by timestamp under the lowest ``seq``. Late records stay separate.

    Args:
        watermarked_df: Records with the watermark at their arrival (``met_ms``).
        gap_ms: The session gap.
        keys: The session keys.
        measures: The measures to aggregate, including the count but excluding member lists.
        marker_ms: When a record's marker is due, or null if it has none. If unset, there are no
            early results, and records are aggregated even if their arrival watermarks differ.
        is_heavy: Selects hot keys, for which an extra pass also aggregates the late records that
            are guaranteed to be accepted. The number of arrivals for a continuously active key
            then depends only on its duration.
    """
    event_time = col("start_ms")
    watermark = col("met_ms")
    is_covered = col("_sheltered")
    is_ahead = event_time > saturating_add(watermark, 1)
    is_late = col("end_ms") - 1 <= watermark
    intervals_df = with_record_interval(watermarked_df, gap_ms).withColumn(
        "_sheltered", lit(False)
    )
    if is_heavy is not None:
        hot_key_df = intervals_df.filter(is_heavy)
        late_df = _flag_covered_late_records(
            hot_key_df.filter(is_late), hot_key_df.filter(is_ahead), gap_ms, keys
        )
        intervals_df = intervals_df.filter(~(is_heavy & is_late)).unionByName(late_df)

    due_ms = lit(None).cast("bigint")
    epoch = when(is_late, watermark)
    if marker_ms is not None:
        # Markers behind the watermark all fire when it next advances.
        due_ms = when(marker_ms <= watermark, watermark).otherwise(marker_ms)
        epoch = watermark
    grouping_cols = {
        "_epoch": epoch,
        "_cell": when(is_ahead, period_index(event_time, gap_ms + 1)),
        "_instant": when(~is_ahead & ~is_late, event_time),
        "_record": when(is_late & ~is_covered, col("seq")),
    }
    arrivals_df = intervals_df.select(
        *keys,
        "met_ms",
        when(~is_ahead & ~is_covered, col("seq")).alias("seq"),
        "start_ms",
        "end_ms",
        due_ms.alias("marker_ms"),
        *measure_input_columns(measures),
        *(column.alias(name) for name, column in grouping_cols.items()),
    )
    aggregated_df = arrivals_df.groupBy(*keys, "marker_ms", *grouping_cols).agg(
        *(F.min(name).alias(name) for name in ("met_ms", "seq", "start_ms")),
        F.max("end_ms").alias("end_ms"),
        *merge_measures(measures),
    )
    return aggregated_df.drop(*grouping_cols)


def _flag_covered_late_records(
    late_df: DataFrame, ahead_df: DataFrame, gap_ms: int, keys: Sequence[str]
) -> DataFrame:
    """Set ``_sheltered`` on the late records that are guaranteed to fall inside an open session.

    Each record in ``ahead_df`` arrived before the watermark reached its event time. A session of
    such records that spans from a late record's event time to beyond its arrival watermark was
    therefore open when the late record arrived, regardless of any other records.
    """
    bucket_ms = gap_ms * GAPS_PER_CUT
    first_bucket, last_bucket = (
        period_index(col(bound), bucket_ms) for bound in ("start_ms", "end_ms")
    )
    sessions_df = (
        sessionize(ahead_df, gap_ms, keys)
        .withColumn("_slab", explode(sequence(first_bucket, last_bucket)))
        .select(
            struct("_slab", *keys).alias("_at"),
            struct("start_ms", "end_ms").alias("_chain"),
        )
    )
    join_condition = (
        (col("_at") == struct(first_bucket.alias("_slab"), *keys))
        & (col("_chain.start_ms") <= col("start_ms"))
        & (col("_chain.end_ms") - 1 > col("met_ms"))
    )
    flagged_df = late_df.join(sessions_df, join_condition, "left").withColumn(
        "_sheltered", isnotnull("_chain")
    )
    return flagged_df.drop("_at", "_chain")
