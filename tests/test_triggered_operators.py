"""Test triggered operators on random feeds, across window configs and large-input code paths."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, NO_WATERMARK
from slackwater.functions.measures import (
    in_order,
    maximum,
    members,
    minimum,
    total,
    with_count,
)
from slackwater.operators import stretches, triggered_sessions, watermarks
from slackwater.operators.session_arrivals import to_arrivals
from slackwater.operators.session_tracker import Session, SessionTracker
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import (
    SourceWatermarkPolicy,
    PeriodicPolicy,
    PerRecordDelayPolicy,
)
from slackwater.operators.windows import sliding
from slackwater.sources.feeds import timed_records
from tests.brute_force import FeedSimulator, select_fields, watermark
from tests.datasets import (
    build_arrow_table,
    assert_same_rows,
    random_log,
    collect_rows,
    parse_log_script,
)

COLUMNS = [
    "rec_key",
    "start_ms",
    "end_ms",
    "n",
    "n_new",
    "reason",
    "emit_seq",
    "watermark_ms",
]

WINDOW_CONFIGS = [
    {"gap": 1, "early": True},
    {"gap": 4, "early": True},
    {"gap": 7, "early": True, "lateness": 3},
    {"gap": 3, "lateness": 6},
    {"size": 12, "slide": 5, "early": True, "lateness": 7},
    {"gap": 2, "early": True, "lateness": 25},
    {"size": 3, "slide": 8, "early": True},
]


@pytest.fixture(autouse=True)
def cut_all_but_the_rarest_keys(monkeypatch):
    monkeypatch.setattr(stretches, "MAX_UNCUT_SPANS", 250)


def build_operator(config, measures):
    trigger = Trigger(
        col("is_last") if config.get("early") else None, config.get("lateness", 0)
    )
    if "gap" in config:
        return TriggeredSessions(config["gap"], ["rec_key"], measures, trigger)
    return TriggeredWindows(
        sliding(config["size"], config["slide"]), ["rec_key"], measures, trigger
    )


def assert_matches_brute_force(spark, config, batches, lists_members=False):
    """Run an operator incrementally over ``batches`` and compare its output to the simulator's."""
    measures = {
        "sum": total("ts_ms"),
        "first": minimum("seq"),
        "top": maximum("rec_value"),
    }
    if lists_members:
        measures["seqs"] = members("ts_ms", "seq")
    operator = build_operator(config, measures)
    actual = []
    state_df = None
    watermark_ms = NO_WATERMARK
    for batch in batches:
        log_df = spark.createDataFrame(
            build_arrow_table("arrival_log", batch)
        ).coalesce(2)
        history = SourceWatermarkPolicy().history(log_df, watermark_ms)
        watermark_ms = MAX_TIMESTAMP_MS if batch is batches[-1] else history.latest
        step = operator.advance(timed_records(log_df), history, watermark_ms, state_df)
        sorted_members = {"seqs": in_order("seqs", "seq")} if lists_members else {}
        actual += collect_rows(
            step.emitted.withColumns(sorted_members).select(*COLUMNS, *measures)
        )
        if batch is not batches[-1]:
            state_df = spark.createDataFrame(step.held.toArrow())

    emissions = FeedSimulator(sum(batches, []), **config).end().emissions
    for emission in emissions:
        values = [
            record.rec_value
            for record in emission.records
            if record.rec_value is not None
        ]
        emission.sum = sum(record.ts_ms for record in emission.records)
        emission.first = min(record.seq for record in emission.records)
        emission.top = max(values, default=None)
        emission.seqs = [record.seq for record in emission.records]
    assert_same_rows(actual, select_fields(emissions, [*COLUMNS, *measures]))


@pytest.mark.parametrize("shape", WINDOW_CONFIGS, ids=str)
def test_operator_matches_brute_force_across_two_batches(spark, shape):
    log = random_log(random.Random(str(shape)), 3000)
    assert_matches_brute_force(spark, shape, [log[:1234], log[1234:]])


@pytest.mark.parametrize("shape", WINDOW_CONFIGS[1:6], ids=str)
def test_large_input_code_paths_match_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(watermarks, "MAX_BROADCAST_WATERMARKS", 0)
    monkeypatch.setattr(stretches, "MAX_BROADCAST_SESSIONS", 0)
    monkeypatch.setattr(stretches, "GAPS_PER_CUT", 3)
    monkeypatch.setattr(triggered_sessions, "HEAVY_STRETCH", 0)
    log = random_log(random.Random(str(shape) * 2), 3000)
    assert_matches_brute_force(spark, shape, [log[:1500], log[1500:]])


@pytest.mark.parametrize(
    "shape", [config for config in WINDOW_CONFIGS if "gap" in config], ids=str
)
def test_session_members_match_accepted_records(spark, monkeypatch, shape):
    if shape["gap"] % 2:
        monkeypatch.setattr(triggered_sessions, "HEAVY_STRETCH", 0)
    log = random_log(random.Random(str(shape) * 3), 4000)
    assert_matches_brute_force(
        spark, shape, [log[:2100], log[2100:]], lists_members=True
    )


def test_dropped_record_stays_excluded_when_session_extends_to_cover_it(spark):
    log = parse_log_script("a20 W20 b12 c16 d12 W40")
    assert_matches_brute_force(spark, {"gap": 4}, [log], lists_members=True)


@pytest.mark.parametrize("shape", [WINDOW_CONFIGS[2], WINDOW_CONFIGS[4]], ids=str)
@pytest.mark.parametrize(
    "policy", [PerRecordDelayPolicy(delay_ms=4), PeriodicPolicy(period_ms=9)], ids=str
)
def test_derived_watermark_matches_equivalent_source_watermark(spark, shape, policy):
    log = random_log(random.Random(str(policy)), 1000)
    records = [
        element
        for element in log
        if element.kind == "record" and element.ts_ms is not None
    ]
    elements = []
    if isinstance(policy, PerRecordDelayPolicy):
        for record in records:
            elements += [record, watermark(record.seq, record.ts_ms - 5)]
    else:
        for record in sorted(records, key=lambda record: record.ts_ms):
            elements += [watermark(None, record.ts_ms // 9 * 9 - 1), record]
    records_df = spark.createDataFrame(build_arrow_table("arrival_log", records))
    actual = build_operator(shape, {}).backfill(records_df, policy).select(*COLUMNS[:6])
    expected = FeedSimulator(elements, **shape).end().emissions
    assert_same_rows(actual, select_fields(expected, actual.columns))


def test_preaggregated_row_count_for_hot_key_is_independent_of_event_rate(spark):
    def count_arrivals(records_per_ms):
        records_df = spark.range(500 * records_per_ms).selectExpr(
            "id AS seq",
            f"id div {records_per_ms} AS met_ms",
            f"greatest(id div {records_per_ms} + 10 - id % 40, 10) AS ts_ms",
        )
        marker_ms = when(col("seq") % 4 == 0, col("ts_ms"))
        return to_arrivals(
            records_df, 5, [], with_count(None), marker_ms, lit(True)
        ).count()

    assert count_arrivals(400) == count_arrivals(40)


SCRIPT_TOKENS = st.builds(
    "{}{}{}".format,
    st.sampled_from("aaW"),
    st.integers(-5, 40),
    st.sampled_from(["", "", "*"]),
)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    words=st.lists(SCRIPT_TOKENS, max_size=30),
    gap=st.integers(1, 6),
    lateness=st.integers(0, 12),
)
def test_session_tracker_matches_brute_force(words, gap, lateness):
    log = parse_log_script(" ".join(words))
    tracker = SessionTracker(lateness)
    for element in log:
        ts_ms = element.ts_ms
        if element.kind == "watermark":
            tracker.advance(ts_ms)
        else:
            tracker.add(
                Session(ts_ms, ts_ms + gap, 1, 0, [(ts_ms, 1)] * element.is_last, [])
            )
    tracker.advance(MAX_TIMESTAMP_MS)

    actual = [
        (reason, start, end, n) for reason, _, _, start, end, n, *_ in tracker.emissions
    ]
    expected = (
        FeedSimulator(log, gap=gap, early=True, lateness=lateness).end().emissions
    )
    assert_same_rows(
        actual, select_fields(expected, ["reason", "start_ms", "end_ms", "n"])
    )
    assert not tracker.sessions
