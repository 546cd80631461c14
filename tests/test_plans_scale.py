"""Check the physical plan properties that determine scalability on large inputs."""

import re

import pytest
from pyspark.sql.functions import col

from slackwater.functions.labels import record_label_measures
from slackwater.operators import producers, watermarks
from slackwater.operators.closing_sessions import AppendModeSessionizer
from slackwater.operators.sessions import (
    merge_sessions,
    sessionize,
    sessionize_for_gaps,
)
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import EndOfInputPolicy, SourceWatermarkPolicy
from slackwater.plans import (
    complete_sessions,
    early_sessions,
    feed_windows,
    room_windows,
    watermark_reports,
    window_calculations,
)
from slackwater.sources.feeds import timed_records
from slackwater.sources.tables import ARRIVAL_LOG


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(report):
        # Disable auto-broadcast: the sample is below the threshold, but no table would be at scale.
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        report(session, sample.path).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, node_type):
    return re.findall(rf"^\(\d+\) {node_type}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "report, shuffles",
    [
        (watermark_reports.watermark_at_arrival, 0),
        (feed_windows.sliding_late_records, 0),
        (room_windows.feed_window_totals, 1),
        (window_calculations.unkeyed_window_function, 1),
        (complete_sessions.user_sessions, 5),
        (feed_windows.sliding_allowed_lateness, 2),
        (feed_windows.early_sliding_windows, 2),
        (early_sessions.early_sessions_backfill, 5),
        (early_sessions.early_session_changelog, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_shuffle_count_and_no_single_partition(
    plan_of, report, shuffles
):
    plan = plan_of(report)
    assert len(nodes(plan, "Exchange")) == shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(room_windows.room_window_gap_fill)
    assert re.search(
        r"PushedFilters: .*IsNotNull\(time_ms\).*LessThan\(temp_f,Infinity\)", plan
    )
    assert "ReadSchema: struct<location:string,temp_f:double,time_ms:bigint>" in plan

    plan = plan_of(early_sessions.early_session_changelog)
    assert "EqualTo(kind,record)" in plan
    assert "rec_value" not in plan


def test_running_aggregate_uses_one_partition_per_arrival_range(plan_of, monkeypatch):
    monkeypatch.setattr(producers, "MAX_BROADCAST_DECLARATIONS", 0)
    plan = plan_of(watermark_reports.gateway_watermark_audit)
    assert "direct_shuffle_partition_id(_range" in plan
    assert "hashpartitioning(_range" not in plan


def test_audit_shuffles_readings_only_to_deduplicate(plan_of):
    shuffles = nodes(plan_of(watermark_reports.gateway_watermark_audit), "Exchange")
    assert ["seq#" in shuffle for shuffle in shuffles] == [True, False]


def bridged_sessions(spark, data_dir):
    """Return the output of a second micro-batch, which merges sessions in state with new ones."""
    records = timed_records(ARRIVAL_LOG.read(spark, data_dir))
    sessionizer = AppendModeSessionizer(3, measures=record_label_measures())
    history = EndOfInputPolicy().history(records)
    state_df = sessionizer.advance(records, history, until=history.latest).held
    return sessionizer.advance(records, history, held=state_df).emitted


@pytest.mark.parametrize("report", [complete_sessions.user_sessions, bridged_sessions])
def test_per_key_window_operator_excludes_member_lists(plan_of, report):
    window_nodes = nodes(plan_of(report), "Window")
    assert window_nodes and not re.search(
        "event_type|labels|rec_value", "".join(window_nodes)
    )


def test_session_tracker_input_excludes_member_columns(plan_of):
    (tracker_node,) = nodes(
        plan_of(early_sessions.early_sessions_backfill), "MapInArrow"
    )
    assert not re.search("members#|rec_value#", tracker_node)


def test_watermark_is_looked_up_once_per_record(plan_of):
    assert plan_of(feed_windows.sliding_late_records).count("watermark_before(") == 1


def test_ranking_applies_partial_top_n_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of(room_windows.hottest_rooms_per_window)


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE and auto-broadcast disabled so plan metrics are easy to read."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def measure_shuffle(df, metric):
    """Execute ``df`` and return its row count and the sum of ``metric`` over all shuffles."""
    plan = df._jdf.queryExecution().executedPlan()
    n_rows = plan.execute().count()
    metric_total = 0
    stack = [plan]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            metric_total += node.metrics().apply(metric).value()
    return n_rows, metric_total


@pytest.mark.parametrize(
    "find_sessions, n_sessions, n_shuffled",
    [
        (
            lambda df: sessionize_for_gaps(df, [1, 2, 3, 4, 5, 6]),
            30_000,
            2 * 5_000 + 30,
        ),
        (lambda df: sessionize(df, 5), 5_000, 5_000 + 5),
        (lambda df: merge_sessions(df, 5), 5_000, 5_000),
    ],
    ids=["sessionize_for_gaps", "sessionize", "merge_sessions"],
)
def test_only_boundary_sessions_are_reshuffled(
    fixed_plans, find_sessions, n_sessions, n_shuffled
):
    disjoint_df = fixed_plans.range(5_000).selectExpr(
        "id * 10 AS ts_ms", "id * 10 AS start_ms", "id * 10 + 5 AS end_ms", "1L AS n"
    )
    assert measure_shuffle(find_sessions(disjoint_df), "shuffleRecordsWritten") == (
        n_sessions,
        n_shuffled,
    )


def test_gap_sweep_partition_count_scales_with_record_count(
    plan_of, spark, sample, monkeypatch
):
    monkeypatch.setattr("slackwater.operators.sessions.RECORDS_PER_TASK", 1)
    n_records = timed_records(ARRIVAL_LOG.read(spark, sample.path)).count()
    plan = plan_of(complete_sessions.session_gap_sweep)
    assert re.search(rf"hashpartitioning\(_slab#\w+, rec_key#\w+, {n_records}\)", plan)


@pytest.mark.parametrize("max_broadcast", [watermarks.MAX_BROADCAST_WATERMARKS, 0])
def test_members_are_not_reshuffled_per_emission(
    fixed_plans, monkeypatch, max_broadcast
):
    monkeypatch.setattr(watermarks, "MAX_BROADCAST_WATERMARKS", max_broadcast)
    one_session_df = fixed_plans.range(2_000).selectExpr(
        "id AS seq",
        "if(id % 20 = 19, 'watermark', 'record') AS kind",
        "string(id) AS rec_value",
        "id AS ts_ms",
        "id % 20 = 18 AS is_last",
    )

    def measure_backfill(marker):
        operator = TriggeredSessions(
            5, measures=record_label_measures(), trigger=Trigger(marker)
        )
        return measure_shuffle(
            operator.backfill(one_session_df, SourceWatermarkPolicy()), "dataSize"
        )

    (n_once, bytes_once), (n_many, bytes_many) = measure_backfill(
        None
    ), measure_backfill(col("is_last"))
    assert (n_once, n_many) == (1, 100)
    assert bytes_many < 1.5 * bytes_once
