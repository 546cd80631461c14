"""Test streaming jobs' emission timing, state retention, and restart and failure recovery."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from slackwater.jobs import (
    early_fixed_windows,
    early_session,
    ingest_messages,
    keyed_early_session,
    lines_to_room_avg,
    room_avg_function,
    room_avg_source_watermarks,
    room_avg_sql,
    room_avg_table,
    session_function,
)
from slackwater.operators import stretches, watermarks
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import PerRecordDelayPolicy
from slackwater.operators.window_functions import WindowFunction
from slackwater.operators.windows import tumbling
from slackwater.plans.early_sessions import (
    batch_watermark_job,
    early_sessions_batch_watermark,
)
from slackwater.plans.room_streams import room_avg_delayed_watermark, room_sliding_avg
from slackwater.plans.room_streams_sql import ROOM_SLIDING_AVG
from slackwater.sinks.append import FolderSink
from slackwater.sinks.folders import Folder
from slackwater.sources.feeds import timed_readings
from slackwater.sources.tables import ROOM_READINGS
from slackwater.streaming.builtin import LATEST_CLOSE_MS
from slackwater.streaming.handovers import SnapshotStore
from slackwater.streaming.job import StreamJob
from slackwater.streaming.relational import sql_query
from slackwater.streaming.triggered import TriggeredStream, columns
from tests.brute_force import FeedSimulator, complete_sessions, select_fields, watermark
from tests.datasets import (
    Dataset,
    assert_same_rows,
    random_log,
    collect_rows,
    parse_log_script,
)
from tests.deployment import Deployment

EMISSION = ["rec_key", *keyed_early_session.EMISSION_COLUMNS]


def readings(*rows):
    return [(seq, 1, *row) for seq, row in enumerate(rows)]


def held(deployment):
    folder = deployment.run.checkpoint / "handovers"
    return SnapshotStore(folder).load(folder.numbered("batch")[-1]).held


def fail_once_after(monkeypatch, owner, method):
    original = getattr(owner, method)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(owner, method, original)
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(owner, method, call_then_fail)


def test_window_is_emitted_once_on_close(spark, tmp_path):
    job = Deployment(spark, room_avg_function.build(), tmp_path)
    assert (
        job.deliver(readings(("a", 68.0, 0), ("a", 70.0, 1000), ("b", 30.0, 0))) == []
    )
    assert job.deliver(readings(("a", 72.0, 2000), ("b", 34.0, 2999))) == []
    closed = [("a", 21.128, 3000), ("b", 0.0, 3000)]
    assert_same_rows(job.deliver(readings(("a", 50.0, 3000))), closed)
    final_output = job.deliver(
        readings(("b", 212.0, 3000), ("b", 99.0, 5)), finish=True
    )
    assert_same_rows(final_output, [*closed, ("a", 10.008, 6000), ("b", 100.08, 6000)])


def test_chained_windows_are_correct_outside_timestamp_range(spark, tmp_path):
    base_times = [-(10**18), 0, LATEST_CLOSE_MS, 10**18]
    rows = [
        ("a", 70.0, base_ms + step * 7000)
        for base_ms in base_times
        for step in range(-6, 7)
    ]
    dataset = Dataset.write(tmp_path, deliveries=3, room_readings=readings(*rows))
    assert_same_rows(
        dataset.run(spark, room_sliding_avg), dataset.sql(ROOM_SLIDING_AVG)
    )


def test_filter_in_custom_sql_does_not_keep_windows_open(spark, tmp_path):
    sql = """
        SELECT unix_millis(window.end) AS end_ms, count(*) AS n FROM sensorData
        WHERE tempF > 80 AND location = 'a' GROUP BY window(rowtime, '1 minute')"""
    job = Deployment(spark, room_avg_sql.build(sql), tmp_path)
    rows = readings(
        ("a", 85.0, -5), ("a", 85.0, 0), ("a", 60.0, 1), ("a", 90.0, 2), ("b", 90.0, 3)
    )
    assert_same_rows(job.deliver(rows, finish=True), [(0, 1), (60_000, 2)])


def test_early_results_are_emitted_while_session_is_open(spark, tmp_path):
    job = Deployment(spark, early_session.build(), tmp_path)
    early = (
        "[apply] TimeWindow{start=30, end=39} : "
        "MyRecord(j,30), MyRecord(k,32), MyRecord(l,34,last=true)"
    )
    assert job.deliver(parse_log_script("j30 l34* k32")) == []
    assert job.deliver(parse_log_script("W34")) == [(30, 39, 3, early)]
    assert collect_rows(held(job).select("start_ms", "end_ms")) == [(30, 39)]

    on_time = early.replace("39", "40") + ", MyRecord(m,35)"
    assert_same_rows(
        job.deliver(parse_log_script("m35 W42")),
        [(30, 39, 3, early), (30, 40, 4, on_time)],
    )
    assert held(job).isEmpty()


@pytest.mark.parametrize(
    "owner, method", [(FolderSink, "__call__"), (SnapshotStore, "save")]
)
def test_emits_exactly_once_after_batch_failure(
    spark, tmp_path, monkeypatch, owner, method
):
    log = random_log(random.Random(1), 400)
    job = Deployment(spark, keyed_early_session.build(), tmp_path)
    job.deliver(log[:150])
    fail_once_after(monkeypatch, owner, method)
    with pytest.raises(StreamingQueryException):
        job.deliver(log[150:300])
    expected = select_fields(
        FeedSimulator(log, gap=5, early=True).end().emissions, EMISSION
    )
    assert_same_rows(job.deliver(log[300:], finish=True), expected)


def test_state_store_job_emits_no_duplicates_after_batch_failure(
    spark, tmp_path, monkeypatch
):
    job = Deployment(spark, room_avg_function.build(), tmp_path)
    fail_once_after(monkeypatch, FolderSink, "__call__")
    with pytest.raises(StreamingQueryException):
        job.deliver(readings(("a", 32.0, 0), ("a", 30.0, 3000)))
    final_output = job.deliver(readings(("a", 34.0, 4000)), finish=True)
    assert_same_rows(final_output, [("a", 0.0, 3000), ("a", 0.0, 6000)])


def test_running_job_evicts_expired_windows_and_old_snapshots(spark, tmp_path):
    def build_writer(run):
        windows = TriggeredWindows(tumbling(10), trigger=Trigger(lateness_ms=20))
        projection = columns("start_ms", "n", "reason")
        stream = TriggeredStream(
            run, windows, PerRecordDelayPolicy(), projection, once_per_seq=True
        )
        return stream.writer(timed_readings(run.stream()))

    job = Deployment(spark, StreamJob(ROOM_READINGS, build_writer), tmp_path)
    query = job.job.follow(job.run)
    try:
        for batch in (
            [(1, 5), (2, 10)],
            [(2, 10), (3, 6)],
            [(3, 6)],
            [(4, 30), (5, 7)],
        ):
            job.land([(seq, 1, "a", 70.0, time) for seq, time in batch])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.output(), [(0, 1, "on_time"), (0, 2, "late"), (10, 1, "on_time")]
    )
    assert_same_rows(held(job).select("start_ms", "n"), [(10, 1), (30, 1)])
    assert (job.run.checkpoint / "handovers").numbered("batch") == [2, 3]
    with pytest.raises(StreamingQueryException, match="seq 0 is out of order"):
        job.deliver([(0, 1, "a", 70.0, 31)])


def test_batch_watermark_advances_after_each_batch(spark, tmp_path):
    log = random_log(random.Random(2), 240, starts=(1000,))
    records = [
        element
        for element in log
        if element.kind == "record" and element.ts_ms is not None
    ]
    job = Deployment(spark, batch_watermark_job(delay_ms=2), tmp_path)
    elements = []
    for offset in range(0, len(records), 60):
        newest_first = sorted(
            records[offset : offset + 60], key=lambda record: -record.ts_ms
        )
        batch = [
            record._replace(seq=offset + i) for i, record in enumerate(newest_first)
        ]
        job.deliver(batch)
        elements += [*batch, watermark(None, batch[0].ts_ms - 3)]
    expected = select_fields(
        FeedSimulator(elements, gap=5, early=True).end().emissions, EMISSION
    )
    assert_same_rows(job.deliver([], finish=True), expected)


def test_single_batch_has_no_late_records_with_batch_watermark(spark, awkward):
    session_cols = EMISSION[:4]
    actual = (
        batch_watermark_job()
        .replay(spark, awkward.path, deliveries=1)
        .select(*session_cols)
    )
    assert_same_rows(
        actual,
        select_fields(complete_sessions(awkward.rows("arrival_log"), 5), session_cols),
    )


def test_invalid_lines_are_quarantined_and_windows_stay_open_across_restart(
    spark, tmp_path
):
    job = Deployment(spark, lines_to_room_avg.build(), tmp_path)
    assert (
        job.deliver([(1, "a.csv", "hall,30,9000"), (2, "a.csv", "hall,warm,1")]) == []
    )
    averages = job.deliver(
        [(3, "b.csv", "hall,34,9001"), (4, "b.csv", None)], finish=True
    )
    assert averages == [("hall", 9000, 2, 0.0)]
    assert_same_rows(
        FolderSink(job.run.quarantine).read(),
        [(2, "a.csv", "hall,warm,1", "bad_temp"), (4, "b.csv", None, "malformed")],
    )


def test_ingested_log_is_valid_session_job_input(spark, tmp_path):
    ingest = Deployment(spark, ingest_messages.build(), tmp_path)
    ingest.deliver(
        [(1, '{"kind":"record","key":3,"timestamp":10,"last":true}'), (2, "{")]
    )
    ingest.deliver([(3, '{"kind":"watermark","timestamp":11}')])
    sessions_folder = Folder(spark, tmp_path / "sessions")
    keyed_early_session.build().replay_into(ingest.run.output, sessions_folder)
    assert collect_rows(FolderSink(sessions_folder).read()) == [
        (3, 10, 15, 1, 1, "early", 11)
    ]
    assert collect_rows(FolderSink(ingest.run.quarantine).read()) == [
        (2, "{", "malformed")
    ]


def test_new_run_rejects_previously_used_output_folder(spark, sample, tmp_path):
    job = keyed_early_session.build()
    (tmp_path / "batch=0").mkdir()
    with pytest.raises(FileExistsError):
        job.replay_into(
            Folder(spark, job.table.path(sample.path)), Folder(spark, tmp_path)
        )


def test_replay_publishes_batches_in_arrival_order(spark, sample, tmp_path):
    job = StreamJob(
        ROOM_READINGS, lambda run: run.publish(run.stream()), ignores=["location"]
    )
    output = Folder(spark, tmp_path / "copy")
    job.replay_into(Folder(spark, job.table.path(sample.path)), output, deliveries=5)
    rows = collect_rows(spark.read.parquet(output.path).orderBy("seq"))
    batch_ids = [row.batch for row in rows]
    assert batch_ids == sorted(batch_ids) and set(batch_ids) == {0, 1, 2, 3, 4}
    assert len(rows) == len(sample.rows("room_readings")) and not any(
        row.location for row in rows
    )


@pytest.mark.parametrize(
    "query", [room_avg_delayed_watermark, early_sessions_batch_watermark]
)
def test_lateness_is_independent_of_file_layout_and_partitioning(
    spark, sample, tmp_path, query
):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", 1)
    for name in ("room_readings.parquet", "arrival_log.parquet"):
        repartitioned_df = spark.read.parquet(f"{sample.path}/{name}").repartition(7)
        repartitioned_df.write.parquet(str(tmp_path / name))
    assert_same_rows(query(other_spark, str(tmp_path)), query(spark, sample.path))


@pytest.mark.parametrize("job", [room_avg_function, room_avg_table, room_avg_sql])
def test_pre_epoch_and_far_future_windows_are_not_dropped(spark, tmp_path, job):
    deployment = Deployment(spark, job.build(), tmp_path)
    future_ms = LATEST_CLOSE_MS + 3000
    assert deployment.deliver(readings(("a", 32.0, -5000))) == []
    batch = readings(
        ("a", 212.0, -4000), *(("a", 50.0, time) for time in (-1000, 1000, future_ms))
    )
    actual = deployment.deliver(batch, finish=True)
    if job is room_avg_function:
        actual = [(1000 * (end - 3000), room, average) for room, average, end in actual]
    averages = {
        -6000: 50.04,
        -3000: 10.008,
        0: 10.008,
        future_ms - future_ms % 3000: 10.008,
    }
    assert_same_rows(
        actual, [(1000 * start, "a", average) for start, average in averages.items()]
    )


def test_sliding_window_spanning_epoch_is_emitted_once(spark, tmp_path):
    sql = """
        SELECT unix_millis(window.start) AS start_ms, count(*) AS n FROM sensorData
        GROUP BY window(rowtime, '6 seconds', '3 seconds')"""
    job = Deployment(spark, room_avg_sql.build(sql), tmp_path)
    assert job.deliver(readings(("a", 70.0, -1000))) == []
    closed = job.deliver(readings(("a", 70.0, 1000), ("a", 70.0, 3000)))
    assert_same_rows(closed, [(-6000, 1), (-3000, 2)])


def test_session_window_query_uses_spark_watermark_and_rejects_pre_epoch_times(
    spark, tmp_path
):
    sql = "SELECT count(*) FROM sensorData GROUP BY location, session_window(rowtime, '1 second')"
    job = Deployment(spark, room_avg_sql.build(sql), tmp_path)
    assert job.deliver(
        readings(("a", 70.0, 0), ("a", 70.0, 900), ("a", 70.0, 5000))
    ) == [(2,)]
    with pytest.raises(StreamingQueryException, match="time -1 needs"):
        job.deliver(readings(("a", 70.0, -1)))


def test_timestamp_overflow_raises_error(spark, tmp_path):
    with pytest.raises(StreamingQueryException, match="overflow"):
        Deployment(spark, room_avg_table.build(), tmp_path).deliver(
            readings(("a", 70.0, 10**17))
        )


def test_restarts_leave_two_snapshots_and_no_staging_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(watermarks, "MAX_BROADCAST_WATERMARKS", 0)
    monkeypatch.setattr(stretches, "MAX_BROADCAST_SESSIONS", -1)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    job = Deployment(spark, keyed_early_session.build(), tmp_path)
    before = os.listdir(checkpoint_dir)
    log = parse_log_script(
        " ".join(f"a{time} W{time + 6}" for time in range(0, 100, 10))
    )
    for offset in range(0, 20, 2):
        published = job.deliver(log[offset : offset + 2])
    assert len(published) == 10 and set(os.listdir(checkpoint_dir)) <= set(before)
    assert job.run.handovers.folder.numbered("batch") == [8, 9]

    # A new process never deletes snapshots it did not write, but it reports the superseded ones.
    job.run = replace(job.run)
    job.deliver([])
    assert job.run.handovers.superseded() == [
        f"{job.run.handovers.folder.path}/batch=8"
    ]


def test_rate_limited_job_drains_backlog_in_order_before_finishing(spark, tmp_path):
    job = Deployment(spark, keyed_early_session.build(), tmp_path)
    job.run = replace(job.run, max_batch_bytes=1)
    log = random_log(random.Random(3), 300)
    for i in range(3):
        job.land(log[100 * i : 100 * i + 100])
        os.utime(tmp_path / "inbox" / f"{i + 1}.parquet", (0, 10**9 + i))
    job.job.drain(job.run, finish=True)
    assert job.run.output.numbered("batch") == [0, 1, 2, 3]
    assert_same_rows(
        job.output(),
        select_fields(FeedSimulator(log, gap=5, early=True).end().emissions, EMISSION),
    )


def test_fixed_windows_emit_early_results_across_restarts(spark, tmp_path):
    job = Deployment(
        spark, early_fixed_windows.build(["rec_key"], tumbling(10)), tmp_path
    )
    assert job.deliver(parse_log_script("a1 b4*")) == []
    assert job.deliver(parse_log_script("W4 c5")) == [(1, 0, 2, 2, "early", 4)]
    assert (1, 0, 3, 1, "on_time", 9) in job.deliver(parse_log_script("W9"))
    assert held(job).isEmpty()


def test_session_function_emits_any_number_of_rows_before_end_of_input(spark, tmp_path):
    def filter_after_start(window, records):
        return [record for record in records if record.ts_ms > window.start_ms]

    function = WindowFunction(filter_after_start, "ts_ms bigint", reads=["ts_ms"])
    job = Deployment(spark, session_function.build(function, keys=[]), tmp_path)
    assert job.deliver(parse_log_script("a1* W1 b2* c3")) == []
    assert_same_rows(
        job.deliver(parse_log_script("W2")), [(1, 8, 3, 2, 2), (1, 8, 3, 3, 2)]
    )
    assert len(job.deliver(parse_log_script("W7"))) == 2 and held(job).isEmpty()


def test_minimum_gateway_watermark_closes_window_across_restarts(spark, tmp_path):
    query = sql_query(
        room_avg_sql.VIEW, room_avg_source_watermarks.CLOSED_ROOM_AVERAGES
    )
    job = Deployment(spark, room_avg_source_watermarks.build(2, query), tmp_path)
    job.land([(1, 1, "a", 30.0, -10), (3, 2, "a", 34.0, -20)], "room_readings")
    assert job.deliver([(2, 1, 5000)], table="gateway_watermarks") == []
    closed = [(-3_000_000, "a", 2, 0.0, 5000)]
    assert job.deliver([(4, 2, 9000)], table="gateway_watermarks") == closed
    assert held(job).isEmpty()
    assert (
        job.deliver([(5, 2, "a", 99.0, 2999)], finish=True, table="room_readings")
        == closed
    )
