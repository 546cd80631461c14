"""Test the batch operators, including how they distribute a hot key across partitions."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from slackwater.functions.event_time import (
    MAX_TIMESTAMP_MS,
    duration_ms,
    floor_to,
    saturating_add,
    period_index,
)
from slackwater.functions.measures import maximum, members, total
from slackwater.operators import producers, sessions
from slackwater.operators.ordered import (
    RangePartitioner,
    exact_quantile,
    with_running_aggregates,
)
from slackwater.operators.producers import compute_min_producer_watermark
from slackwater.operators.scan import scan_groups, to_values
from slackwater.operators.series import fill_gaps
from slackwater.operators.stretches import SessionGroups, with_record_interval
from slackwater.operators.window_functions import WindowFunction
from slackwater.operators.windows import aggregate_windows, sliding
from slackwater.sources.feeds import timed_records
from slackwater.sources.messages import parse_feed_messages
from tests.brute_force import complete_sessions, select_fields
from tests.datasets import build_arrow_table, assert_same_rows, random_log, collect_rows

SESSION_COLUMNS = ["rec_key", "start_ms", "end_ms", "n"]
LOG = random_log(random.Random(3), 1500)


@pytest.fixture
def records(spark):
    return timed_records(spark.createDataFrame(build_arrow_table("arrival_log", LOG)))


def test_duration_parsing():
    assert list(map(duration_ms, ["3 seconds", "6h", "5ms", "20"])) == [
        3000,
        21600000,
        5,
        20,
    ]
    for text in ("soon", "1us", "-3s"):
        with pytest.raises(ValueError):
            duration_ms(text)


def test_time_arithmetic_floors_negative_times_and_does_not_overflow(spark):
    df = spark.createDataFrame(pa.table({"t": [-11, -10, -1, 0, 9, MAX_TIMESTAMP_MS]}))
    ts = col("t")
    assert collect_rows(
        df.select(floor_to(ts, 10), period_index(ts, 10), saturating_add(ts, 5))
    ) == [
        (-20, -2, -6),
        (-10, -1, -5),
        (-10, -1, 4),
        (0, 0, 5),
        (0, 0, 14),
        (MAX_TIMESTAMP_MS - 7, MAX_TIMESTAMP_MS // 10, MAX_TIMESTAMP_MS),
    ]


@pytest.mark.parametrize("size, slide", [(10, 5), (12, 8), (4, 10)])
def test_sliding_windows_from_panes(records, size, slide):
    expected = Counter(
        start
        for record in collect_rows(records)
        for start in range(record.ts_ms - size + 1, record.ts_ms + 1)
        if start % slide == 0
    )
    assert_same_rows(
        aggregate_windows(records, sliding(size, slide)), list(expected.items())
    )


@pytest.mark.parametrize("slab_ms, capacity", [(3, 1000), (16, 1000), (16, 1)])
def test_sessions_are_independent_of_partitioning(
    records, monkeypatch, slab_ms, capacity
):
    monkeypatch.setattr(sessions, "SLAB_MS", slab_ms)
    monkeypatch.setattr(sessions, "MAX_RECORDS_PER_SLAB", capacity)
    expected = complete_sessions(LOG, gap=5)
    assert_same_rows(
        sessions.sessionize(records, 5, ["rec_key"]),
        select_fields(expected, SESSION_COLUMNS),
    )

    assigned_df = sessions.assign_sessions(records, 5, ["rec_key"])
    assert_same_rows(
        assigned_df.select("seq", "start_ms", "end_ms", "n", "member_no"),
        [
            (record.seq, session.start_ms, session.end_ms, session.n, member_no)
            for session in expected
            for member_no, record in enumerate(session.records, 1)
        ],
    )

    sweep_df = sessions.sessionize_for_gaps(records, [1, 20], ["rec_key"]).select(
        "gap_ms", *SESSION_COLUMNS
    )
    assert_same_rows(
        sweep_df,
        [
            (gap, *row)
            for gap in (1, 20)
            for row in select_fields(complete_sessions(LOG, gap), SESSION_COLUMNS)
        ],
    )


def test_records_with_skewed_timestamps_are_numbered_across_seq_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(sessions, "MAX_RECORDS_PER_SLAB", 100)
    skewed_df = spark.range(1000).selectExpr("id AS seq", "id % 2 AS ts_ms")
    assert_same_rows(
        sessions.assign_sessions(skewed_df, 5),
        [
            (seq, seq % 2, 0, 6, 1000, seq % 2 * 500 + seq // 2 + 1)
            for seq in range(1000)
        ],
    )


def test_extreme_timestamps_form_separate_sessions(spark):
    min_ts, max_ts = -(2**63), 2**63 - 1
    df = spark.createDataFrame(
        pa.table({"ts_ms": [min_ts, 0, max_ts], "seq": [1, 2, 3]})
    )
    expected = [(min_ts, min_ts + 5, 1), (0, 5, 1), (max_ts, max_ts, 1)]
    assert_same_rows(sessions.sessionize(df, 5), expected)
    assert_same_rows(
        sessions.assign_sessions(df, 5).select(*SESSION_COLUMNS[1:]), expected
    )


def test_long_session_merges_with_overlapping_sessions_across_slabs(spark):
    spans = {
        "start_ms": [0, 25_000, 45_000, 45_011],
        "end_ms": [45_000, 25_005, 45_010, 45_016],
        "n": [100, 1, 2, 1],
    }
    merged_df = sessions.merge_sessions(
        spark.createDataFrame(pa.table(spans)), gap_ms=5
    )
    assert_same_rows(merged_df, [(0, 45_010, 103), (45_011, 45_016, 1)])


def test_hot_key_is_split_into_session_groups_at_inactivity_gaps(spark):
    hot_key_df = (
        spark.range(200_000).filter("id % 1000 < 700").select(col("id").alias("ts_ms"))
    )
    groups = SessionGroups(with_record_interval(hot_key_df, 5), 5, [])
    sizes_df = groups.number(hot_key_df, col("ts_ms")).groupBy("stretch").count()
    max_size = sizes_df.agg(F.max("count")).first()[0]
    assert max_size < 5_000
    assert groups.heavy_keys(2 * max_size) is None
    assert (
        hot_key_df.filter(groups.heavy_keys(max_size // 2)).count()
        == hot_key_df.count()
    )


def test_session_groups_split_at_gaps_not_aligned_with_slab_boundaries(spark):
    df = (
        spark.range(100_000)
        .filter("(id + 60) % 251 < 240")
        .select(col("id").alias("ts_ms"))
    )
    groups = SessionGroups(with_record_interval(df, 5), 5, [])
    sizes_df = groups.number(df, col("ts_ms")).groupBy("stretch").count()
    assert sizes_df.agg(F.max("count")).first()[0] == 240


def test_single_key_sessions_are_distributed_across_partitions(spark):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.adaptive.enabled", False)
    df = spark_session.range(400).selectExpr(
        "7 AS user", "id div 4 * 86400000 + id AS ts_ms"
    )
    result_df = sessions.sessionize(
        df, 3_600_000, ["user"], {"times": members("ts_ms")}
    )
    rows = collect_rows(result_df.select(spark_partition_id(), F.size("times")))
    assert (
        len({partition for partition, _ in rows}) == 4
        and [n for _, n in rows] == [4] * 100
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_records_use_only_their_own_producer_watermark(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(producers, "MAX_BROADCAST_DECLARATIONS", max_broadcast)
    watermarks = pa.table(
        {"p": [2, 2, 2, 4], "seq": [1, 3, 4, 2], "watermark_ms": [9, 5, None, -7]}
    )
    df = spark.range(25).selectExpr("id div 5 + 1 AS p", "id % 5 AS seq")
    expected = {(2, 2): 9, (2, 3): 9, (2, 4): 9, (4, 3): -7, (4, 4): -7}
    result_df = producers.with_producer_watermark(
        df, spark.createDataFrame(watermarks), "p"
    )
    assert_same_rows(result_df, [(*row, expected.get(row)) for row in collect_rows(df)])


def test_unknown_json_fields_of_any_depth_or_length_are_ignored(spark):
    # The last four messages are intentionally malformed.
    nested = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    prefix = '{"kind":"record","timestamp":5,'
    cases = {
        f'{prefix}"x":{nested},"value":"]\\"é"}}': ("ok", ']"é'),
        f'{prefix}"{"n" * 60_000}":1{"0" * 9000}}}': ("ok", None),
        f'{prefix}"value":{nested}}}': ("bad_field", None),
        f'{prefix}"x":{nested.replace("1", "01")}}}': ("malformed", None),
        f'{prefix}"x":{nested[:-1]}}}}}': ("malformed", None),
        f'{prefix}"x":{nested}}} {{}}': ("malformed", None),
        nested: ("malformed", None),
    }
    messages_df = spark.createDataFrame(
        pa.table({"seq": range(7), "raw_text": list(cases)})
    )
    parsed_df = (
        parse_feed_messages(messages_df).orderBy("seq").select("status", "rec_value")
    )
    assert collect_rows(parsed_df) == list(cases.values())


def test_range_partitions_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).selectExpr("if(id < 19000, id, id * id * id) AS v")
    sizes_df = (
        RangePartitioner(df, "v", 10).number(df, "v", "range").groupBy("range").count()
    )
    assert [size for _, size in sizes_df.collect()] == pytest.approx(
        [2000] * 10, abs=450
    )


@pytest.mark.parametrize("keys", [[], ["rec_key"]])
def test_running_aggregates_cover_strictly_earlier_rows(records, keys):
    measures = {"n": total(lit(1)), "last": maximum("seq")}
    result_df = with_running_aggregates(records, "ts_ms", measures, keys, totals=True)
    rows, expected = collect_rows(records), []
    for row in rows:
        group = [other for other in rows if not keys or other.rec_key == row.rec_key]
        preceding = [other.seq for other in group if other.ts_ms < row.ts_ms]
        expected.append(
            (row.seq, len(preceding) or None, max(preceding, default=None), len(group))
        )
    assert_same_rows(result_df.select("seq", "n", "last", "n_total"), expected)


def test_exact_quantile_distinguishes_values_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 1001)
    assert exact_quantile(df, "id", Fraction(4, 5)) == 2**62 + 800
    assert exact_quantile(df.limit(0), "id", Fraction(4, 5)) is None


def test_producer_without_watermark_blocks_global_watermark(spark):
    rows = [(1, 1, 100), (2, 2, None), (3, 1, 200)]
    df = spark.createDataFrame(build_arrow_table("gateway_watermarks", rows))
    assert collect_rows(compute_min_producer_watermark(df, "gateway_id")) == []
    assert_same_rows(
        compute_min_producer_watermark(df, "gateway_id", 50), [(1, 100), (3, 200)]
    )


def test_only_short_gaps_are_filled(spark):
    series = pa.table({"room": ["a"] * 3, "start_ms": [0, 30, 70], "n": [4, 5, 6]})
    filled_df = fill_gaps(
        spark.createDataFrame(series), ["room"], step_ms=10, max_missing=2
    )
    assert_same_rows(
        filled_df.drop("room"), [(0, 4), (10, 0), (20, 0), (30, 5), (70, 6)]
    )


def test_scan_groups_handles_groups_spanning_arrow_batches(spark):
    def check_order(_, rows):
        values = [value for (value,) in rows]
        yield len(values), values == sorted(values)

    df = spark.range(50_000).selectExpr("nullif(id % 2, 1) AS key", "-id AS value")
    result_df = scan_groups(
        df, ["key"], ["value"], ["value"], check_order, "n int, sorted boolean"
    )
    assert_same_rows(result_df, [(0, 25_000, True), (None, 25_000, True)])


def test_converts_arrow_arrays_to_python_values():
    nested = pa.array(
        [[{"a": 0, "b": ""}], None, [], [{"a": 2**62 + 1, "b": None}, None]]
    )
    assert to_values(nested.slice(1)) == [None, [], [(2**62 + 1, None), None]]
    assert to_values(nested.slice(3)) == [[(2**62 + 1, None), None]]


def test_window_function_can_return_zero_one_or_many_rows(spark):
    def get_odd_timestamp_offsets(window, rows):
        return ((row.ts_ms - window.start_ms,) for row in rows if row.ts_ms % 2)

    window_fn = WindowFunction(
        get_odd_timestamp_offsets, "offset_ms bigint", reads=["ts_ms"]
    )
    df = spark.createDataFrame(pa.table({"ts_ms": [1, 7, 20]}))
    result_df = window_fn.over_windows(df, sliding(10, 5))
    assert_same_rows(result_df, [(-5, 5, 6), (0, 10, 1), (0, 10, 7), (5, 15, 2)])
