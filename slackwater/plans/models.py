"""Lightweight models for session gaps, room baselines, forecasting and marker classification."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from slackwater.defaults import KEY_GAP_MS, ROOM_WINDOW_MS
from slackwater.functions.measures import maximum
from slackwater.operators.ordered import (
    RangePartitioner,
    exact_quantile,
    with_running_aggregates,
)
from slackwater.operators.reuse import checkpoint_to_storage
from slackwater.operators.sessions import count_by_event_time
from slackwater.plans.room_windows import compute_room_averages
from slackwater.sources.feeds import is_record, timed_records
from slackwater.sources.tables import ARRIVAL_LOG, ROOM_READINGS

# Readings outside this range are sensor faults and are excluded from the forecast.
PLAUSIBLE_RANGE_F = (0, 150)
# Lengths, in windows, of the per-room moving averages used as forecast features.
LOOKBACKS = (2, 5, 20)
# Deviations from those averages are treated as noise up to this size, and the excess as trend.
NOISE_C = 1.0
# L2 penalty that shrinks the forecast towards the latest value when training data is sparse.
RIDGE_PENALTY = 1.0

# Pseudo-counts used to smooth each marker rate towards its prior.
VALUE_PRIOR_WEIGHT = 4
PACE_PRIOR_WEIGHT = 50


def session_gap_fit(
    spark: SparkSession,
    data_dir: str,
    first_gap_ms: float = KEY_GAP_MS,
    max_passes: int = 100,
) -> DataFrame:
    """Estimate the gap that separates within-session from between-session event intervals.

    Runs k-means (k=2) on the log of the per-key intervals, moving the gap to the geometric midpoint
    of the two clusters until they converge. Each iteration reads only a histogram of the intervals.

    Returns:
        One row: ``gap_ms``, the cluster sizes ``n_short`` and ``n_long``, and the clusters'
        geometric means ``short_ms`` and ``long_ms``.
    """
    records = timed_records(ARRIVAL_LOG.read(spark, data_dir))
    measures = {"previous_ms": maximum("ts_ms")}
    event_times = count_by_event_time(records, ["rec_key"])
    with_previous = with_running_aggregates(
        event_times,
        "ts_ms",
        measures,
        ["rec_key"],
        ranges=RangePartitioner(records, "ts_ms"),
    )
    intervals = with_previous.select(
        (col("ts_ms") - col("previous_ms")).alias("step_ms")
    ).dropna()
    histogram = checkpoint_to_storage(intervals.groupBy("step_ms").count(), "steps")

    clusters = _cluster_intervals(histogram, first_gap_ms)
    n_short = None
    for _ in range(max_passes - 1):
        stats = clusters.first()
        if stats.n_short == n_short:
            break
        clusters = _cluster_intervals(histogram, stats.gap_ms)
        n_short = stats.n_short
    return clusters


def room_baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    spreads: float = 3,
    min_spread_c: float = 0.1,
    min_windows: int = 10,
) -> DataFrame:
    """Detect anomalies in the second half of each room's series against a first-half baseline.

    ``min_spread_c`` floors the standard deviation, which is zero for a stuck sensor. Rooms with
    fewer than ``min_windows`` training windows are skipped.

    Returns:
        One row per anomalous window: ``location``, ``start_ms`` and ``avg_temp_c``, with the room's
        ``mean_c`` and standard deviation ``spread_c``.
    """
    by_time = Window.partitionBy("location").orderBy("start_ms")
    full_partition = by_time.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_train = 2 * (row_number().over(by_time) - 1) < count("*").over(full_partition)
    train_temp = when(col("trains"), col("avg_temp_c"))
    baseline = {
        "n_train": count(train_temp).over(full_partition),
        "mean_c": avg(train_temp).over(full_partition),
        "spread_c": greatest(
            stddev_samp(train_temp).over(full_partition), lit(min_spread_c)
        ),
    }
    is_anomaly = F.abs(col("avg_temp_c") - col("mean_c")) > spreads * col("spread_c")
    return (
        compute_room_averages(ROOM_READINGS.read(spark, data_dir))
        .withColumn("trains", is_train)
        .withColumns(baseline)
        .filter(~col("trains") & (col("n_train") >= min_windows) & is_anomaly)
        .select("location", "start_ms", "avg_temp_c", "mean_c", "spread_c")
    )


def room_temp_forecast(
    spark: SparkSession, data_dir: str, train_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Forecast each room's next average, training on the earliest ``train_share`` of windows.

    A single linear model is shared by all rooms. It predicts the change from the latest window
    using that window's deviations from the room's moving averages, with separate weights for small
    and large deviations.

    Returns:
        One row per held-out window that directly follows another: ``location``, ``start_ms``,
        ``actual_c`` and ``predicted_c``.
    """
    readings = ROOM_READINGS.read(spark, data_dir).filter(
        col("temp_f").between(*PLAUSIBLE_RANGE_F)
    )
    samples = checkpoint_to_storage(
        _build_forecast_features(compute_room_averages(readings)), "forecast-cases"
    )
    is_train = col("start_ms") <= lit(exact_quantile(samples, "start_ms", train_share))
    features = [
        component
        for lookback in LOOKBACKS
        for component in _noise_and_trend(f"pull_{lookback}")
    ]
    weights = _fit_ridge(
        samples.filter(is_train), features, col("actual_c") - col("latest_c")
    )
    change = sum(weight * feature for weight, feature in zip(weights, features))
    predicted = (col("latest_c") + change).alias("predicted_c")
    return samples.filter(~is_train).select(
        "location", "start_ms", "actual_c", predicted
    )


def marker_classifier(
    spark: SparkSession, data_dir: str, train_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Predict marker probabilities, training on the first ``train_share`` of labeled records.

    The model uses only features available on arrival, so it could drive early firing: the record's
    value and its ``pace``, which says whether it is newer than its key's earlier records. The
    marker rate for each value and pace is smoothed towards the value's rate, which is in turn
    smoothed towards the global rate.

    Returns:
        One row per record not used for training: ``seq``, the label ``is_last`` and the predicted
        probability ``p_last``.
    """
    records = ARRIVAL_LOG.read(spark, data_dir).filter(is_record())
    is_labeled = col("is_last").isNotNull()
    cutoff = exact_quantile(records.filter(is_labeled), "seq", train_share)
    is_train = is_labeled & (col("seq") <= lit(cutoff))
    samples = checkpoint_to_storage(_build_marker_features(records), "marker-features")

    counts = (
        samples.filter(is_train)
        .groupBy("value_hash", "pace")
        .agg(count("*").alias("n"), count_if("is_last").alias("n_markers"))
    )
    global_rate = counts.agg(
        coalesce(F.sum("n_markers") / F.sum("n"), lit(0.5))
    ).first()[0]
    pace_entries = collect_list(struct("pace", struct("n", "n_markers")))
    model = counts.groupBy("value_hash").agg(
        _smoothed_rate(
            F.sum("n_markers"), F.sum("n"), lit(global_rate), VALUE_PRIOR_WEIGHT
        ).alias("rate"),
        map_from_entries(pace_entries).alias("by_pace"),
    )

    pace_counts = try_element_at("by_pace", col("pace"))
    value_pace_rate = _smoothed_rate(
        pace_counts["n_markers"], pace_counts["n"], col("rate"), PACE_PRIOR_WEIGHT
    )
    return (
        samples.filter(~is_train)
        .join(model, "value_hash", "left")
        .select(
            "seq",
            "is_last",
            coalesce(value_pace_rate, "rate", lit(global_rate)).alias("p_last"),
        )
    )


def _cluster_intervals(histogram: DataFrame, gap_ms: float) -> DataFrame:
    """Split intervals at ``gap_ms``; return cluster sizes, geometric means and the updated gap."""
    is_short = col("step_ms") <= gap_ms
    weights = {
        "short": when(is_short, col("count")),
        "long": when(~is_short, col("count")),
    }
    means = {
        cluster: exp(F.sum(weight * log("step_ms")) / F.sum(weight))
        for cluster, weight in weights.items()
    }
    return histogram.agg(
        coalesce(sqrt(means["short"] * means["long"]), lit(gap_ms)).alias("gap_ms"),
        *(
            zeroifnull(F.sum(weight)).alias(f"n_{cluster}")
            for cluster, weight in weights.items()
        ),
        *(mean.alias(f"{cluster}_ms") for cluster, mean in means.items()),
    )


def _build_forecast_features(averages: DataFrame) -> DataFrame:
    """Build features for each window that directly follows another, using only earlier windows."""
    by_time = Window.partitionBy("location").orderBy("start_ms")
    previous_temp = lag("avg_temp_c").over(by_time)
    deviations = {
        f"pull_{lookback}": avg("avg_temp_c").over(by_time.rowsBetween(-lookback, -1))
        - previous_temp
        for lookback in LOOKBACKS
    }
    is_consecutive = lag("start_ms").over(by_time) == col("start_ms") - ROOM_WINDOW_MS
    return (
        averages.withColumns(
            {"follows": is_consecutive, "latest_c": previous_temp, **deviations}
        )
        .filter("follows")
        .select(
            "location",
            "start_ms",
            col("avg_temp_c").alias("actual_c"),
            "latest_c",
            *deviations,
        )
    )


def _noise_and_trend(deviation_col: str) -> tuple[Column, Column]:
    noise = least(greatest(deviation_col, lit(-NOISE_C)), lit(NOISE_C))
    return noise, col(deviation_col) - noise


def _fit_ridge(
    samples: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Fit ridge regression weights with a single aggregation; empty input gives all zeros."""
    products = [zeroifnull(F.sum(a * b)) for a in features for b in [*features, target]]
    moments = np.reshape(samples.agg(*products).first(), (len(features), -1))
    gram = moments[:, :-1] + RIDGE_PENALTY * np.eye(len(features))
    return np.linalg.solve(gram, moments[:, -1]).tolist()


def _build_marker_features(records: DataFrame) -> DataFrame:
    """Build the ``value_hash`` and ``pace`` features.

    Values can be long, so they are hashed to reduce shuffle size. A key's first record is
    classified as ``newest``.
    """
    hashed = records.select(
        "seq", "rec_key", "ts_ms", "is_last", xxhash64("rec_value").alias("value_hash")
    )
    with_running_max = with_running_aggregates(
        hashed, "seq", {"newest_ms": maximum("ts_ms")}, ["rec_key"]
    )
    ts = col("ts_ms")
    previous_max_ts = col("newest_ms")
    pace = (
        when(ts < previous_max_ts, "overtaken")
        .when(ts == previous_max_ts, "tied")
        .otherwise("newest")
    )
    return with_running_max.select("seq", "is_last", "value_hash", pace.alias("pace"))


def _smoothed_rate(
    successes: Column, trials: Column, prior: Column, prior_weight: int
) -> Column:
    return (successes + prior_weight * prior) / (trials + prior_weight)
