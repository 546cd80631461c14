"""Running aggregates and order statistics that avoid sending all of a key's rows to one task."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from slackwater.functions.measures import (
    Measures,
    measure_input_columns,
    merge_measures,
)
from slackwater.session import get_shuffle_partitions

# Range boundaries are estimated from a sample of about this many rows per range.
SAMPLES_PER_RANGE = 500
# Quantiles use finer ranges, since only the range containing the result is sorted.
QUANTILE_RANGES_PER_PARTITION = 16


class RangePartitioner:
    """Splits a numeric column into fixed, balanced ranges, by default one per shuffle partition.

    As in Spark's range partitioning, boundaries come from a sample, which affects only the balance.
    Here they are constants in the query plan, so every branch and task retry uses the same ones.
    """

    def __init__(self, df: DataFrame, column: str, count: int | None = None):
        count = count or get_shuffle_partitions(df.sparkSession)
        values = df.select(column)
        sample = values.sample(
            min(1.0, count * SAMPLES_PER_RANGE / max(values.count(), 1)), seed=0
        )
        probabilities = [i / count for i in range(1, count)]
        self.cuts = sorted(
            set(sample.approxQuantile(column, probabilities, min(0.01, 0.25 / count)))
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add each row's zero-based range id as the column ``output_col``."""
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=column, outputCol=output_col
        ).transform(df)
        return bucketed.withColumn(output_col, col(output_col).cast("int"))


def with_running_aggregates(
    df: DataFrame,
    order_col: str,
    measures: Measures,
    keys: Sequence[str] = (),
    *,
    totals: bool = False,
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Add each aggregate over the key's rows with a strictly smaller ``order_col``; null if none.

    Rows are range-partitioned and scanned in parallel. Each scan starts from a seed row that
    aggregates the preceding ranges, so the only step that spans a whole key reads one row per range.

    Args:
        df: Input rows, whose ``order_col`` must be a non-null integer.
        order_col: Column to order the rows by.
        measures: Aggregates to compute, keyed by output column name.
        keys: Grouping columns. If empty, aggregate over all rows.
        totals: Also add each aggregate over all of the key's rows, as ``<name>_total``.
        ranges: Precomputed partitioner, to avoid scanning ``df`` for range boundaries.
    """
    ranges = ranges or RangePartitioner(df, order_col)
    bucketed = ranges.number(df, order_col, "_range").select(
        "*", *measure_input_columns(measures)
    )

    seed_input = bucketed
    if not keys:
        # Without keys, every range can be seeded, so rows with all-null measures can be skipped.
        all_ranges = df.sparkSession.range(len(ranges)).selectExpr("int(id) AS _range")
        non_null_rows = bucketed.filter(
            reduce(or_, (col(name).isNotNull() for name in measures))
        )
        seed_input = non_null_rows.unionByName(all_ranges, allowMissingColumns=True)
    key_window = Window.partitionBy(*keys).orderBy("_range")
    total_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_totals = {
        f"{name}_total": measure.merge(col(name), total_window)
        for name, measure in measures.items()
        if totals
    }
    seeds = (
        seed_input.groupBy(*keys, "_range")
        .agg(*merge_measures(measures))
        .select(
            *keys,
            "_range",
            *merge_measures(
                measures, key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            *(column.alias(name) for name, column in key_totals.items()),
        )
    )

    # Seed rows have a null order column, so they sort first within their range.
    range_window = Window.partitionBy("_range", *keys).orderBy(order_col)
    preceding_window = range_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.unionByName(seeds, allowMissingColumns=True)
        .repartitionById(len(ranges), "_range")
        .select(
            *df.columns,
            *merge_measures(measures, preceding_window),
            *(F.max(name).over(preceding_window).alias(name) for name in key_totals),
        )
        .filter(col(order_col).isNotNull())
    )


def exact_quantile(df: DataFrame, column: str, quantile: Fraction) -> int | None:
    """Return the ``ceil(quantile * n)``-th smallest of the n values in ``column``; None if n is 0.

    Per-range counts identify the range that contains the value, and only that range is sorted.
    """
    num_ranges = get_shuffle_partitions(df.sparkSession) * QUANTILE_RANGES_PER_PARTITION
    bucketed = RangePartitioner(df, column, num_ranges).number(
        df.select(column), column, "_range"
    )
    range_sizes = sorted(bucketed.groupBy("_range").count().collect())
    rank = math.ceil(quantile * sum(size for _, size in range_sizes))
    for range_id, size in range_sizes:
        if rank <= size:
            counts = (
                bucketed.filter(col("_range") == range_id)
                .groupBy("_range", column)
                .count()
            )
            running_count = F.sum("count").over(
                Window.partitionBy("_range").orderBy(column)
            )
            candidates = counts.withColumn("_seen", running_count).filter(
                col("_seen") >= rank
            )
            return candidates.agg(F.min(column)).first()[0]
        rank -= size
    return None
