"""Check approximate and model-based results against error bounds or a holdout baseline."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from slackwater.plans.feed_windows import sliding_distinct_keys
from slackwater.plans.fragments_sql import ROOM_AVERAGES
from slackwater.plans.models import (
    marker_classifier,
    room_baseline_anomalies,
    room_temp_forecast,
)
from slackwater.plans.room_streams import (
    room_avg_delayed_watermark,
    window_temp_quantiles,
)
from slackwater.plans.watermark_reports import lateness_quantiles
from tests.brute_force import mean_celsius, filter_usable_readings
from tests.datasets import Dataset, assert_same_rows, collect_rows, parametrize_queries


def assert_quantiles(result, groups, probabilities, relative_error):
    rows = collect_rows(result)
    assert sorted(row[0] for row in rows) == sorted(groups)
    for group, n, *estimates in rows:
        values = sorted(groups[group])
        assert n == len(values)
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert (
                bisect_right(values, estimate) >= (probability - relative_error) * n - 1
            )
            assert (
                bisect_left(values, estimate) <= (probability + relative_error) * n + 1
            )


@parametrize_queries(window_temp_quantiles)
def test_temperature_quantile_rank_error_is_within_tolerance(dataset, result):
    temps_by_minute = defaultdict(list)
    for reading in filter_usable_readings(dataset.rows("room_readings")):
        temps_by_minute[reading.time_ms // 60_000 * 60_000].append(reading.temp_f)
    assert_quantiles(result, temps_by_minute, (0.05, 0.5, 0.95), 0.01)


@parametrize_queries(lateness_quantiles)
def test_lateness_quantile_rank_error_is_within_tolerance(dataset, result):
    lateness_by_gateway = defaultdict(list)
    max_time_ms = -math.inf
    for reading in dataset.rows("room_readings"):
        if reading.time_ms is not None:
            max_time_ms = max(max_time_ms, reading.time_ms)
            lateness_by_gateway[reading.gateway_id].append(
                max_time_ms - reading.time_ms
            )
    assert_quantiles(result, lateness_by_gateway, (0.5, 0.95, 0.99), 0.001)


@parametrize_queries(sliding_distinct_keys)
def test_distinct_key_count_is_within_five_percent(dataset, result):
    keys_by_window = defaultdict(list)
    for element in dataset.rows("arrival_log"):
        if element.kind == "record" and None not in (element.ts_ms, element.rec_key):
            for offset in range(10):
                keys_by_window[(element.ts_ms // 60_000 - offset) * 60_000].append(
                    element.rec_key
                )
    rows = collect_rows(result)
    assert sorted(row.start_ms for row in rows) == sorted(keys_by_window)
    for start, n, n_keys in rows:
        assert n == len(keys_by_window[start])
        assert n_keys == pytest.approx(len(set(keys_by_window[start])), rel=0.05, abs=2)


@parametrize_queries(room_avg_delayed_watermark)
def test_delayed_watermark_drops_only_late_readings(dataset, result):
    all_temps = defaultdict(list)
    on_time_temps = defaultdict(list)
    max_time_ms = -math.inf
    for reading in filter_usable_readings(dataset.rows("room_readings")):
        window = reading.location, reading.time_ms // 3000 * 3000
        all_temps[window].append(reading.temp_f)
        if max_time_ms - reading.time_ms < 10_000:
            on_time_temps[window].append(reading.temp_f)
        max_time_ms = max(max_time_ms, reading.time_ms)

    rows = collect_rows(result)
    actual = {(row.location, row.start_ms): row for row in rows}
    assert len(actual) == len(rows)
    assert on_time_temps.keys() <= actual.keys() <= all_temps.keys()
    for window, row in actual.items():
        assert len(on_time_temps[window]) <= row.n <= len(all_temps[window])
        if row.n == len(all_temps[window]):
            assert row.avg_temp_c == pytest.approx(
                mean_celsius(all_temps[window]), 1e-9, 1e-9
            )


@parametrize_queries(room_baseline_anomalies)
def test_anomalies_exceed_three_stddevs_from_room_baseline(dataset, result):
    series_by_room, expected = defaultdict(list), []
    for room, start, _, average in collect_rows(
        dataset.sql(f"FROM {ROOM_AVERAGES} ORDER BY start_ms")
    ):
        series_by_room[room].append((start, average))
    for room, series in series_by_room.items():
        baseline = [average for _, average in series[: math.ceil(len(series) / 2)]]
        if len(baseline) >= 10:
            mean, stddev = statistics.fmean(baseline), max(
                statistics.stdev(baseline), 0.1
            )
            scored = series[len(baseline) :]
            expected += [
                (room, *w, mean, stddev)
                for w in scored
                if abs(w[1] - mean) > 3 * stddev
            ]
    assert_same_rows(result, expected)


def held_out_windows(readings):
    """Return the (current, previous) window averages for each window after the training cutoff."""
    temps = defaultdict(list)
    for reading in filter_usable_readings(readings):
        if 0 <= reading.temp_f <= 150:
            temps[reading.location, reading.time_ms // 3000 * 3000].append(
                reading.temp_f
            )
    windows = [(room, start) for room, start in temps if (room, start - 3000) in temps]
    starts = sorted(start for _, start in windows)
    return {
        (room, start): (
            mean_celsius(temps[room, start]),
            mean_celsius(temps[room, start - 3000]),
        )
        for room, start in windows
        if start > starts[(4 * len(starts) + 4) // 5 - 1]
    }


@parametrize_queries(room_temp_forecast)
def test_forecast_error_does_not_exceed_naive_baseline(dataset, result):
    held_out = held_out_windows(dataset.rows("room_readings"))
    rows = collect_rows(result)
    assert_same_rows(
        [row[:3] for row in rows], [(*key, avgs[0]) for key, avgs in held_out.items()]
    )
    squared_error = sum((row.predicted_c - row.actual_c) ** 2 for row in rows)
    assert squared_error <= sum(
        (actual - previous) ** 2 for actual, previous in held_out.values()
    )


def test_forecast_has_no_leakage_from_current_or_future_windows(
    spark, awkward, tmp_path
):
    readings = awkward.rows("room_readings")
    holdout_start = min(start for _, start in held_out_windows(readings))
    modified = [
        (
            r._replace(temp_f=r.temp_f / 2)
            if r.time_ms >= holdout_start and 0 <= r.temp_f <= 150
            else r
        )
        for r in filter_usable_readings(readings)
    ]
    before, after = (
        room_temp_forecast(spark, ds.path)
        .filter(f"start_ms = {holdout_start}")
        .drop("actual_c")
        for ds in (awkward, Dataset.write(tmp_path, room_readings=modified))
    )
    assert_same_rows(after, before)


def train_test_split(log):
    records = [element for element in log if element.kind == "record"]
    labeled = [record for record in records if record.is_last is not None]
    training = set(labeled[: (4 * len(labeled) + 4) // 5])
    return training, [record for record in records if record not in training]


@parametrize_queries(marker_classifier)
def test_marker_classifier_error_is_within_tolerance_of_per_value_baseline(
    dataset, result
):
    training, held_out = train_test_split(dataset.rows("arrival_log"))
    rows = collect_rows(result)
    assert_same_rows([row[:2] for row in rows], [(r.seq, r.is_last) for r in held_out])
    assert all(0 <= row.p_last <= 1 for row in rows)

    labels_by_value = defaultdict(list)
    for record in training:
        labels_by_value[record.rec_value].append(record.is_last)
    rates = {
        value: statistics.fmean(labels) for value, labels in labels_by_value.items()
    }
    base_rate = sum(record.is_last for record in training) / max(len(training), 1)
    labeled = [record for record in held_out if record.is_last is not None]
    baseline_error = sum(
        (rates.get(r.rec_value, base_rate) - r.is_last) ** 2 for r in labeled
    )
    model_error = sum(
        (row.p_last - row.is_last) ** 2 for row in rows if row.is_last is not None
    )
    assert model_error <= 1.05 * baseline_error


def test_marker_classifier_has_no_label_leakage(spark, awkward, tmp_path):
    training, held_out = train_test_split(awkward.rows("arrival_log"))
    flipped = [
        r if r.is_last is None else r._replace(is_last=not r.is_last) for r in held_out
    ]
    modified = Dataset.write(tmp_path, arrival_log=[*training, *flipped])
    before, after = (
        marker_classifier(spark, ds.path).drop("is_last") for ds in (awkward, modified)
    )
    assert_same_rows(after, before)
