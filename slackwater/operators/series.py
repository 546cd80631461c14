"""Operators on a time series with one row per key and window, ordered by ``start_ms``.

A series is already aggregated, so the number of rows per key depends on the time range covered and
not on the number of input records.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lead, lit, sequence, try_subtract, when

from slackwater.operators.scan import scan_groups


def fill_gaps(
    series_df: DataFrame, keys: Sequence[str], step_ms: int, max_missing: int
) -> DataFrame:
    """Forward-fill gaps of up to ``max_missing`` windows, setting ``n`` to 0 in the added rows."""
    next_start = lead("start_ms").over(Window.partitionBy(*keys).orderBy("start_ms"))
    is_fillable = try_subtract(next_start, "start_ms") <= (max_missing + 1) * step_ms
    fill_until = when(is_fillable, next_start - step_ms).otherwise(col("start_ms"))
    window_starts = sequence("start_ms", "_filled_to", lit(step_ms).cast("bigint"))
    return (
        series_df.withColumn("_filled_to", fill_until)
        .withColumn("_start", explode(window_starts))
        .withColumn("n", when(col("_start") == col("start_ms"), col("n")).otherwise(0))
        .withColumn("start_ms", col("_start"))
        .drop("_filled_to", "_start")
    )


def smooth_exponentially(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Return ``keys``, ``start_ms``, ``value_col`` and its smoothed value as ``output_col``.

    This is an exponential moving average: each window has weight ``alpha`` and the previous average
    has weight ``1 - alpha``. Empty windows neither decay nor reset it.
    """

    def compute_ema(_: tuple, windows: Iterator[tuple]) -> Iterator[tuple]:
        ema = None
        for start, observed in windows:
            ema = observed if ema is None else alpha * observed + (1 - alpha) * ema
            yield start, observed, ema

    schema = f"start_ms bigint, {value_col} double, {output_col} double"
    return scan_groups(
        series_df, keys, ["start_ms"], ["start_ms", value_col], compute_ema, schema
    )
