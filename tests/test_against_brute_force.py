"""Compare jobs and reports that depend on arrival order with a record-at-a-time reference."""

import json
import math
import statistics
from collections import defaultdict
from itertools import pairwise

from slackwater.jobs.early_fixed_windows import early_fixed_windows_job
from slackwater.jobs.early_session import early_session_job
from slackwater.jobs.ingest_messages import feed_messages_ingest
from slackwater.jobs.keyed_early_session import keyed_early_session_job
from slackwater.jobs.messages_to_sessions import messages_to_early_sessions
from slackwater.jobs.room_avg_source_watermarks import room_avg_source_watermarks_job
from slackwater.jobs.session_function import early_session_function_job
from slackwater.jobs.session_split import session_split_job
from slackwater.plans import early_sessions, live_sessions
from slackwater.plans.complete_sessions import sessions_max_length
from slackwater.plans.feed_windows import early_sliding_windows
from slackwater.plans.fragments_sql import ROOM_AVERAGES
from slackwater.plans.models import session_gap_fit
from slackwater.plans.room_triggers import (
    room_avg_lagging_gateways,
    room_overheat_early,
)
from slackwater.plans.room_windows import room_temp_smoothing
from slackwater.plans.session_state import session_state_profile
from slackwater.plans.stored_tables import current_sessions_upsert
from slackwater.plans.window_calculations import (
    early_session_function,
    unkeyed_window_function,
)
from tests.brute_force import (
    FeedSimulator,
    complete_sessions,
    format_windows,
    mean_celsius,
    select_fields,
    records_by_key,
    filter_usable_readings,
    watermark,
    without_keys,
)
from tests.datasets import Element, assert_same_rows, collect_rows, parametrize_queries

HOUR = 3_600_000


def session_to_tuple(session):
    return session.rec_key, session.start_ms, session.end_ms, session.n


def emission_avg_celsius(emission):
    return mean_celsius(record.rec_value for record in emission.records)


def assert_emits(result, simulator):
    assert_same_rows(
        result, select_fields(simulator.end().emissions, result.column_names)
    )


@parametrize_queries(session_split_job)
def test_split_sessions(dataset, result):
    simulator = FeedSimulator(without_keys(dataset.rows("arrival_log")), gap=3).end()
    assert_same_rows(result, format_windows(simulator.emissions))


@parametrize_queries(early_session_job)
def test_unkeyed_early_sessions(dataset, result):
    simulator = FeedSimulator(
        without_keys(dataset.rows("arrival_log")), gap=5, early=True
    ).end()
    assert_same_rows(result, format_windows(simulator.emissions, "[apply] "))


@parametrize_queries(keyed_early_session_job)
def test_keyed_early_sessions(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True)
    assert_emits(result, simulator)


@parametrize_queries(live_sessions.sessions_allowed_lateness)
def test_sessions_with_allowed_lateness(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5, lateness=20)
    assert_emits(result, simulator)


@parametrize_queries(early_sessions.early_sessions_allowed_lateness)
def test_early_sessions_with_allowed_lateness(dataset, result):
    simulator = FeedSimulator(
        dataset.rows("arrival_log"), gap=5, early=True, lateness=20
    )
    assert_emits(result, simulator)


@parametrize_queries(early_sliding_windows)
def test_early_sliding_windows(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), size=10, slide=5, early=True)
    assert_emits(result, simulator)


@parametrize_queries(early_fixed_windows_job)
def test_unkeyed_early_sliding_windows(dataset, result):
    simulator = FeedSimulator(
        without_keys(dataset.rows("arrival_log")), size=10, slide=5, early=True
    )
    assert_emits(result, simulator)


@parametrize_queries(early_session_function_job)
def test_streaming_window_function_runs_on_every_emission(dataset, result):
    expected = []
    for emission in (
        FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end().emissions
    ):
        pairs = list(pairwise(emission.records))
        max_gap = max((b.ts_ms - a.ts_ms for a, b in pairs), default=None)
        n_out_of_order = sum(b.seq < a.seq for a, b in pairs)
        expected.append(
            (
                *session_to_tuple(emission),
                max_gap,
                n_out_of_order,
                emission.watermark_ms,
            )
        )
    assert_same_rows(result, expected)


@parametrize_queries(room_avg_source_watermarks_job)
def test_windows_close_on_min_gateway_watermark(dataset, result):
    declarations = dataset.rows("gateway_watermarks")
    elements = []
    watermarks = {row.gateway_id: -math.inf for row in declarations}
    for seq, gateway, watermark_ms in declarations:
        if watermark_ms is not None:
            watermarks[gateway] = max(watermark_ms, watermarks[gateway])
            elements.append(watermark(seq, min(watermarks.values())))
    for r in filter_usable_readings(dataset.rows("room_readings")):
        elements.append(
            Element(r.seq, "record", r.location, r.temp_f, r.time_ms, False)
        )
    elements.sort(key=lambda element: (element.seq, element.kind))
    expected = [
        (1000 * e.start_ms, e.rec_key, e.n, emission_avg_celsius(e), e.watermark_ms)
        for e in FeedSimulator(elements, size=3000).end().emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(session_state_profile)
def test_session_state_before_each_watermark_advance(dataset, result):
    simulator, expected = FeedSimulator([], gap=5), []
    for element in [*dataset.rows("arrival_log"), watermark(None, math.inf)]:
        ts_ms = element.ts_ms
        if ts_ms is not None and element.kind == "record":
            simulator.arrive(element)
        elif (
            ts_ms is not None
            and element.kind == "watermark"
            and ts_ms > simulator.watermark
        ):
            panes = simulator.open_panes()
            evicted_sizes = [pane.n for pane in panes if pane.end_ms - 1 <= ts_ms]
            state = (
                len(panes),
                len({pane.rec_key for pane in panes}),
                sum(pane.n for pane in panes),
            )
            advance = None if ts_ms == math.inf else ts_ms, element.seq
            expected.append((*advance, *state, len(evicted_sizes), sum(evicted_sizes)))
            simulator.rise(ts_ms, element.seq)
    assert_same_rows(result, expected)


@parametrize_queries(live_sessions.keyed_sessions_late)
def test_keyed_sessions_count_late_records(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5).end()
    expected = [
        (
            *session_to_tuple(e),
            sum(r.ts_ms <= simulator.met[r.seq] for r in e.records),
            e.watermark_ms,
        )
        for e in simulator.emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(live_sessions.session_late_records)
def test_late_record_outcomes(dataset, result):
    log = dataset.rows("arrival_log")
    simulator = FeedSimulator(log, gap=5).end()
    dropped, expected = set(simulator.dropped), []
    for record in log:
        if record.seq in simulator.met and record.ts_ms <= (
            watermark_ms := simulator.met[record.seq]
        ):
            outcome = (
                "kept"
                if record.ts_ms + 4 > watermark_ms
                else "dropped" if record in dropped else "saved"
            )
            expected.append(
                (record.seq, record.rec_key, record.ts_ms, watermark_ms, outcome)
            )
    assert_same_rows(result, expected)


@parametrize_queries(live_sessions.session_fragmentation)
def test_session_fragmentation(dataset, result):
    log = dataset.rows("arrival_log")
    pane_by_record = {
        r: pane for pane in FeedSimulator(log, gap=5).end().closed for r in pane.records
    }
    expected = []
    for session in complete_sessions(log, gap=5):
        panes = [
            pane_by_record[record]
            for record in session.records
            if record in pane_by_record
        ]
        expected.append(
            (*session_to_tuple(session), session.n - len(panes), len(set(panes)))
        )
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.early_sessions_backfill)
def test_backfill_lists_record_values_for_every_emission(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end()
    expected = [
        (*session_to_tuple(e), [r.rec_value for r in e.records], e.reason, e.emit_seq)
        for e in simulator.emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(early_session_function)
def test_window_function_runs_on_every_emission(dataset, result):
    expected = []
    for emission in (
        FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end().emissions
    ):
        pairs = list(pairwise(emission.records))
        max_gap = max((b.ts_ms - a.ts_ms for a, b in pairs), default=0)
        n_out_of_order = sum(b.seq < a.seq for a, b in pairs)
        expected.append(
            (*session_to_tuple(emission), emission.reason, max_gap, n_out_of_order)
        )
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.early_session_changelog)
def test_early_session_changelog(dataset, result):
    expected = []
    for emission in (
        FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end().emissions
    ):
        expected.append((*session_to_tuple(emission), "add", emission.watermark_ms))
        expected += [
            (*session_to_tuple(old), "retract", emission.watermark_ms)
            for old in emission.replaces
        ]
    assert_same_rows(result, expected)


@parametrize_queries(current_sessions_upsert)
def test_current_sessions_upsert(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end()
    expected = [
        (*session_to_tuple(session), len(session.emissions))
        for session in simulator.closed
    ]
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.open_sessions_at_stop)
def test_open_sessions_at_stop(dataset, result):
    simulator = FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True)
    expected = [
        (*session_to_tuple(s), s.n_emitted, len(s.pending))
        for s in simulator.open_panes()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.early_result_payoff)
def test_early_result_payoff_per_key(dataset, result):
    counts_by_key = defaultdict(list)
    for session in (
        FeedSimulator(dataset.rows("arrival_log"), gap=5, early=True).end().closed
    ):
        n_superseded = sum(not emission.stands for emission in session.emissions)
        counts = 1, session.was_delivered, n_superseded, len(session.emissions)
        counts_by_key[session.rec_key].append(counts)
    expected = [(key, *map(sum, zip(*counts))) for key, counts in counts_by_key.items()]
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.purchase_early_sessions)
def test_purchases_trigger_early_emission_at_end_of_hour(dataset, result):
    by_hour = defaultdict(list)
    for seq, event in enumerate(dataset.rows("events")):
        if event.ts is not None:
            ts_ms = event.ts // 1000
            is_marker = event.event_type == "purchase"
            by_hour[ts_ms // HOUR].append(
                Element(seq, "record", event.user_id, "", ts_ms, is_marker)
            )
    elements = []
    for hour in range(min(by_hour, default=0), max(by_hour, default=0) + 8):
        elements += [*by_hour[hour], watermark(None, (hour + 1) * HOUR - 1)]
    simulator = FeedSimulator(elements, gap=6 * HOUR, early=True)
    expected = [
        (*session_to_tuple(e), e.n_new, e.reason, e.watermark_ms)
        for e in simulator.emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(early_sessions.early_sessions_batch_watermark)
def test_batch_watermarks_emit_results_while_sessions_are_open(dataset, result):
    elements, period = [], -math.inf
    for element in dataset.rows("arrival_log"):
        if element.kind == "record" and element.ts_ms is not None:
            elements.append(element)
            if element.ts_ms // 2 > period:
                elements.append(watermark(element.seq, element.ts_ms - 1))
                period = element.ts_ms // 2
    assert_emits(result, FeedSimulator(elements, gap=5, early=True))
    triggered_rows = [
        row for row in collect_rows(result) if row.watermark_ms is not None
    ]
    assert (
        sum(row.watermark_ms < row.end_ms - 1 for row in triggered_rows)
        > len(result) / 10
    )


@parametrize_queries(room_overheat_early)
def test_overheating_rooms_trigger_early_emission(dataset, result):
    elements = []
    for r in dict.fromkeys(filter_usable_readings(dataset.rows("room_readings"))):
        elements.append(
            Element(r.seq, "record", r.location, r.temp_f, r.time_ms, r.temp_f >= 90)
        )
        elements.append(watermark(r.seq, r.time_ms - 1))
    expected = [
        (e.rec_key, e.start_ms, e.n, e.n_new, emission_avg_celsius(e), e.reason)
        for e in FeedSimulator(elements, size=60_000, early=True).end().emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(room_avg_lagging_gateways)
def test_lagging_gateways_are_excluded_from_watermark(dataset, result):
    watermarks, elements = {}, []
    for seq, gateway, watermark_ms in dataset.rows("gateway_watermarks"):
        if watermark_ms is not None:
            watermarks[gateway] = max(
                watermark_ms, watermarks.get(gateway, watermark_ms)
            )
            within_lag = [
                w for w in watermarks.values() if w >= max(watermarks.values()) - 60_000
            ]
            elements.append(watermark(seq, min(within_lag)))
    for r in filter_usable_readings(dataset.rows("room_readings")):
        elements.append(
            Element(r.seq, "record", r.location, r.temp_f, r.time_ms, False)
        )
    elements.sort(key=lambda element: (element.seq, element.kind))
    expected = [
        (e.rec_key, e.start_ms, e.n, emission_avg_celsius(e), e.emit_seq)
        for e in FeedSimulator(elements, size=3000).end().emissions
    ]
    assert_same_rows(result, expected)


@parametrize_queries(unkeyed_window_function)
def test_unkeyed_window_function_finds_out_of_order_records(dataset, result):
    expected = []
    for session in complete_sessions(without_keys(dataset.rows("arrival_log")), gap=3):
        for record in session.records:
            if n_inversions := sum(
                r.seq < record.seq and r.ts_ms > record.ts_ms for r in session.records
            ):
                expected.append(
                    (record.seq, session.start_ms, session.end_ms, n_inversions)
                )
    assert_same_rows(result, expected)


@parametrize_queries(sessions_max_length)
def test_sessions_split_at_max_length(dataset, result):
    expected = []
    for session in complete_sessions(dataset.rows("arrival_log"), gap=5):
        timestamps = [record.ts_ms for record in session.records]
        while timestamps:
            segment = [ts_ms for ts_ms in timestamps if ts_ms < timestamps[0] + 25]
            timestamps = timestamps[len(segment) :]
            ended_by = "length" if timestamps else "gap"
            expected.append(
                (session.rec_key, segment[0], segment[-1], len(segment), ended_by)
            )
    assert_same_rows(result, expected)


@parametrize_queries(room_temp_smoothing)
def test_room_temp_exponential_smoothing(dataset, result):
    ema_by_room, expected = {}, []
    for room, start, _, temp_c in collect_rows(
        dataset.sql(f"FROM {ROOM_AVERAGES} ORDER BY start_ms")
    ):
        ema_by_room[room] = 0.2 * temp_c + 0.8 * ema_by_room.get(room, temp_c)
        expected.append((room, start, temp_c, ema_by_room[room]))
    assert_same_rows(result, expected)


@parametrize_queries(session_gap_fit)
def test_session_gap_fit(dataset, result):
    deltas = []
    for records in records_by_key(dataset.rows("arrival_log")).values():
        deltas += [
            b.ts_ms - a.ts_ms for a, b in pairwise(records) if a.ts_ms != b.ts_ms
        ]
    gap = 5.0
    for _ in range(100):
        short, long = [d for d in deltas if d <= gap], [d for d in deltas if d > gap]
        means = [
            statistics.geometric_mean(group) if group else None
            for group in (short, long)
        ]
        if short and long:
            gap = math.sqrt(math.prod(means))
        if sum(delta <= gap for delta in deltas) == len(short):
            break
    assert_same_rows(result, [(gap, len(short), len(long), *means)])


def parse_message_reference(text):
    def is_bigint(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        message = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return ("malformed",) + (None,) * 5
    kind, ts_ms, key, value, last = map(
        message.get, ("kind", "timestamp", "key", "value", "last")
    )
    if kind not in ("record", "watermark"):
        return ("bad_kind",) + (None,) * 5
    if not is_bigint(ts_ms):
        return ("bad_timestamp",) + (None,) * 5
    if kind == "watermark":
        return "ok", kind, None, None, ts_ms, None
    has_valid_types = isinstance(value, str | None) and isinstance(last, bool | None)
    if not has_valid_types or not (key is None or is_bigint(key)):
        return ("bad_field",) + (None,) * 5
    return "ok", kind, key, value, ts_ms, bool(last)


@parametrize_queries(feed_messages_ingest)
def test_message_validation_matches_strict_json_parser(dataset, result):
    expected = [
        (seq, *parse_message_reference(text))
        for seq, text in dataset.rows("feed_messages")
    ]
    assert_same_rows(result, expected)


@parametrize_queries(messages_to_early_sessions)
def test_early_sessions_from_raw_messages(dataset, result):
    log = [
        Element(seq, *parse_message_reference(text)[1:])
        for seq, text in dataset.rows("feed_messages")
    ]
    assert_emits(result, FeedSimulator(log, gap=5, early=True))
