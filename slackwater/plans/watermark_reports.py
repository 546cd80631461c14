"""Reports on watermark behavior and on the data loss caused by different watermark delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from slackwater.defaults import ROOM_WINDOW_MS
from slackwater.functions.event_time import NO_WATERMARK
from slackwater.functions.measures import maximum, total
from slackwater.operators.ordered import RangePartitioner, with_running_aggregates
from slackwater.operators.producers import with_producer_watermark
from slackwater.operators.watermarks import SourceWatermarkPolicy, PerRecordDelayPolicy
from slackwater.operators.windows import tumbling
from slackwater.sources.feeds import (
    is_record,
    is_watermark,
    timed_readings,
    usable_readings,
)
from slackwater.sources.tables import ARRIVAL_LOG, GATEWAY_WATERMARKS, ROOM_READINGS

CANDIDATE_DELAYS_MS = (0, 1_000, 3_000, 10_000, 30_000, 60_000, 300_000)

LATENESS_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def watermark_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the source watermark at its arrival and a flag for late records.

    Returns:
        Each record's ``seq``, ``rec_key`` and ``ts_ms``, plus ``watermark_ms`` (null before the
        first watermark) and ``is_behind`` (false if the event time is null).
    """
    log = ARRIVAL_LOG.read(spark, data_dir)
    watermarked = SourceWatermarkPolicy().history(log).stamp(log.filter(is_record()))
    watermark = nullif("met_ms", lit(NO_WATERMARK))
    is_late = coalesce(col("ts_ms") <= watermark, lit(False))
    return watermarked.select(
        "seq",
        "rec_key",
        "ts_ms",
        watermark.alias("watermark_ms"),
        is_late.alias("is_behind"),
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source watermark's effect, lag and record count since the previous watermark.

    The effect is ``advance``, ``repeat`` or ``regress``. The lag is the maximum event time seen so
    far minus the effective watermark.

    Returns:
        One row per watermark: ``seq``, ``in_force_ms``, ``effect``, ``n_records`` and ``lag_ms``,
        which is null before the first record.
    """
    log = ARRIVAL_LOG.read(spark, data_dir).filter(col("ts_ms").isNotNull())
    elements = log.filter(is_record() | is_watermark()).select(
        "seq",
        when(is_record(), col("ts_ms")).alias("record_ms"),
        when(is_watermark(), col("ts_ms")).alias("claim_ms"),
    )
    watermark = col("claim_ms")
    prior_max = col("highest_ms")
    running_aggs = {
        "highest_ms": maximum(watermark),
        "newest_ms": maximum("record_ms"),
        "previous_seq": maximum(when(watermark.isNotNull(), col("seq"))),
    }
    # A watermark and the records since the previous watermark share the same previous_seq.
    watermarks = (
        with_running_aggregates(elements, "seq", running_aggs)
        .groupBy("previous_seq")
        .agg(
            count("record_ms").alias("n_records"),
            *(
                F.max(name).alias(name)
                for name in ("seq", "claim_ms", "highest_ms", "newest_ms")
            ),
        )
        .filter(watermark.isNotNull())
    )
    effective_watermark = greatest(watermark, prior_max)
    effect = when(watermark == prior_max, "repeat").when(
        watermark < prior_max, "regress"
    )
    return watermarks.select(
        "seq",
        effective_watermark.alias("in_force_ms"),
        effect.otherwise("advance").alias("effect"),
        "n_records",
        try_subtract("newest_ms", effective_watermark).alias("lag_ms"),
    )


def gateway_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gateway's late reading count and maximum lateness against its own watermark.

    Returns:
        One row per ``gateway_id``: ``n`` (reading count), ``n_uncovered`` (readings that arrived
        before its first watermark), ``n_behind`` and ``max_behind_ms``.
    """
    readings = _read_gateway_times(spark, data_dir)
    watermarks = GATEWAY_WATERMARKS.read(spark, data_dir)
    lateness = when(col("ts_ms") <= col("met_ms"), try_subtract("met_ms", "ts_ms"))
    return (
        with_producer_watermark(readings.distinct(), watermarks, "gateway_id")
        .groupBy("gateway_id")
        .agg(
            count("*").alias("n"),
            count_if(col("met_ms").isNull()).alias("n_uncovered"),
            count(lateness).alias("n_behind"),
            F.max(lateness).alias("max_behind_ms"),
        )
    )


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness quantiles per gateway, relative to the feed's maximum event time so far.

    Returns:
        One row per ``gateway_id``: the row count ``n`` and the quantiles ``p50_ms``, ``p95_ms`` and
        ``p99_ms``.
    """
    readings = _read_gateway_times(spark, data_dir)
    lateness = greatest(col("met_ms") + 1, "ts_ms") - col("ts_ms")
    sketch = percentile_approx(
        lateness, list(LATENESS_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        col("quantiles")[i].alias(name) for i, name in enumerate(LATENESS_QUANTILES)
    )
    return (
        PerRecordDelayPolicy()
        .history(readings)
        .stamp(readings)
        .groupBy("gateway_id")
        .agg(count("*").alias("n"), sketch.alias("quantiles"))
        .select("gateway_id", "n", *quantiles)
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count the dropped readings and affected room windows for each candidate delay.

    All candidates are evaluated in one pass, so adding candidates does not shuffle more rows.

    Returns:
        One row per ``delay_ms``: the reading counts ``n_kept`` and ``n_dropped``, ``n_windows_hit``
        (at least one reading dropped) and ``n_windows_lost`` (all readings dropped).
    """
    readings = usable_readings(ROOM_READINGS.read(spark, data_dir))
    windows = tumbling(ROOM_WINDOW_MS)
    drops = [
        count_if(col("met_ms") >= windows.last_instant() + delay) for delay in delays_ms
    ]
    window_counts = (
        windows.assign(PerRecordDelayPolicy().history(readings).stamp(readings))
        .groupBy("location", "start_ms")
        .agg(count("*").alias("n"), array(*drops).alias("drops"))
    )

    def build_delay_metrics(delay_ms: int, n_dropped: Column) -> Column:
        return struct(
            lit(delay_ms).cast("bigint").alias("delay_ms"),
            zeroifnull(F.sum(col("n") - n_dropped)).alias("n_kept"),
            zeroifnull(F.sum(n_dropped)).alias("n_dropped"),
            count_if(n_dropped > 0).alias("n_windows_hit"),
            count_if(n_dropped == col("n")).alias("n_windows_lost"),
        )

    metrics = [
        build_delay_metrics(delay, col("drops")[i]) for i, delay in enumerate(delays_ms)
    ]
    return window_counts.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def watermark_delay_fit(
    spark: SparkSession, data_dir: str, keep_percent: int = 99
) -> DataFrame:
    """Find the minimum watermark delay that retains ``keep_percent`` of each gateway's readings.

    The delay is fitted on the first half of the gateway's readings in arrival order and evaluated
    on the rest. Both steps use a histogram of the delay required to retain each reading.

    Returns:
        One row per ``gateway_id``: ``delay_ms``, the split sizes ``n_train`` and ``n_test``, and
        ``n_test_dropped``.
    """
    readings = _read_gateway_times(spark, data_dir)
    running_aggs = {"newest_ms": maximum("ts_ms"), "n_before": total(lit(1))}
    partitioner = RangePartitioner(readings, "seq")
    running_stats = with_running_aggregates(
        readings.distinct(),
        "seq",
        running_aggs,
        ["gateway_id"],
        totals=True,
        ranges=partitioner,
    )

    windows = tumbling(ROOM_WINDOW_MS)
    required_delay = greatest(col("newest_ms") - windows.last_instant(), lit(0))
    is_train = 2 * zeroifnull("n_before") < col("n_before_total")
    histogram = (
        windows.assign(running_stats)
        .groupBy("gateway_id", required_delay.alias("delay_ms"))
        .agg(count_if(is_train).alias("train"), count_if(~is_train).alias("test"))
    )

    running_window = Window.partitionBy("gateway_id").orderBy("delay_ms")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = histogram.withColumns(
        {
            "n_train": F.sum("train").over(full_window),
            "n_test": F.sum("test").over(full_window),
            "train_kept": F.sum("train").over(running_window),
            "test_kept": F.sum("test").over(running_window),
        }
    )
    return (
        candidates.filter(col("train_kept") * 100 >= col("n_train") * keep_percent)
        .groupBy("gateway_id")
        .agg(
            *(F.min(name).alias(name) for name in ("delay_ms", "n_train", "n_test")),
            F.max(col("n_test") - col("test_kept")).alias("n_test_dropped"),
        )
    )


def _read_gateway_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_readings(ROOM_READINGS.read(spark, data_dir)).select(
        "seq", "gateway_id", "ts_ms"
    )
