"""Test each job's CLI entry point and the shared entry point for reports."""

import pyarrow.parquet as pq
import pytest

from slackwater.__main__ import main as run_report
from slackwater.jobs import (
    early_fixed_windows,
    early_session,
    ingest_lines,
    ingest_messages,
    keyed_early_session,
    lines_to_room_avg,
    load_table,
    messages_to_sessions,
    room_avg_function,
    room_avg_source_watermarks,
    room_avg_sql,
    room_avg_table,
    session_bridge,
    session_function,
    session_split,
    sliding_members,
)
from slackwater.plans.stored_tables import (
    RoomRollupTable,
    RoomWindowTable,
    SessionTable,
)
from slackwater.sinks.folders import Folder
from tests.datasets import Dataset, build_arrow_table, parse_log_script

READINGS = [(1, 1, "hall", 30.0, 1000), (2, 1, "hall", 34.0, 4000)]
LINES = [(1, "a.csv", "hall,32,4000"), (2, "a.csv", "location,temp,time")]
MESSAGES = [(1, '{"kind":"record","key":3,"value":"a","timestamp":10}'), (2, "")]

# Maps each job to (CLI options, input rows, expected stdout lines).
CLI_CASES = {
    room_avg_function: (["--window", "5 seconds"], READINGS, ["hall\t0.0\t5000"]),
    room_avg_table: (
        ["--window", "1min"],
        READINGS,
        ["1969-12-31 20:30:00\thall\t0.0"],
    ),
    room_avg_sql: (
        [
            "--sql",
            "SELECT max(tempF) FROM sensorData GROUP BY window(rowtime, '1 hour')",
        ],
        READINGS,
        ["34.0"],
    ),
    sliding_members: (
        [],
        parse_log_script("W5 b7 a4 W10 c12 W15 W20"),
        [
            "0\t10\t2\tTimeWindow{start=0, end=10} triggered : MyRecord(a,4),MyRecord(b,7)",
            "5\t15\t2\tTimeWindow{start=5, end=15} triggered : MyRecord(b,7),MyRecord(c,12)",
            "10\t20\t1\tTimeWindow{start=10, end=20} triggered : MyRecord(c,12)",
        ],
    ),
    session_bridge: (
        [],
        parse_log_script("a1 c7 W5 b4 W10"),
        [
            "1\t10\t3\tTimeWindow{start=1, end=10} : MyRecord(a,1), MyRecord(b,4), MyRecord(c,7)"
        ],
    ),
    session_split: (
        [],
        parse_log_script("a1 c7 W5 b4 W10"),
        [
            "1\t4\t1\tTimeWindow{start=1, end=4} : MyRecord(a,1)",
            "4\t10\t2\tTimeWindow{start=4, end=10} : MyRecord(b,4), MyRecord(c,7)",
        ],
    ),
    early_session: (
        ["--marker", "rec_value = 'a'"],
        parse_log_script("a1 W1 b2"),
        [
            "1\t6\t1\t[apply] TimeWindow{start=1, end=6} : MyRecord(a,1)",
            "1\t7\t2\t[apply] TimeWindow{start=1, end=7} : MyRecord(a,1), MyRecord(b,2)",
        ],
    ),
    keyed_early_session: (
        ["--keys", "rec_value", "--gap", "2ms"],
        parse_log_script("a1* b1 W1"),
        ["a\t1\t3\t1\t1\tearly\t1", "b\t1\t3\t1\t1\ton_time\tNULL"],
    ),
    early_fixed_windows: (
        ["--slide", "10ms"],
        parse_log_script("a1* W1"),
        ["0\t1\t1\tearly\t1"],
    ),
    session_function: (
        [
            "--function",
            "slackwater.plans.window_calculations:PACING",
            "--marker",
            "",
            "--keys",
        ],
        parse_log_script("a3* b1 W3"),
        ["1\t8\t2\t2\t1\tNULL"],
    ),
    ingest_lines: (["--quarantine", "{}"], LINES, ["1\thall\t32.0\t4000"]),
    lines_to_room_avg: (["--quarantine", "{}"], LINES, ["hall\t3000\t1\t0.0"]),
    ingest_messages: (["--quarantine", "{}"], MESSAGES, ["1\trecord\t3\ta\t10\tfalse"]),
    messages_to_sessions: (
        ["--quarantine", "{}"],
        MESSAGES,
        ["3\t10\t15\t1\t1\ton_time\tNULL"],
    ),
}


@pytest.mark.parametrize("job", CLI_CASES, ids=lambda job: job.__name__)
def test_job_prints_results(spark, tmp_path, capsys, job):
    options, rows, expected_lines = CLI_CASES[job]
    input_path = tmp_path / "input.parquet"
    pq.write_table(build_arrow_table(job.build().table.name, rows), input_path)
    job.main(
        [
            "--input",
            str(input_path),
            *(option.format(tmp_path / "bad") for option in options),
        ]
    )
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected_lines)


def test_reads_readings_and_watermarks_from_same_directory(spark, tmp_path, capsys):
    for name, rows in [
        ("room_readings", READINGS[:1]),
        ("gateway_watermarks", [(2, 1, 2999)]),
    ]:
        pq.write_table(build_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    room_avg_source_watermarks.main(["--input", str(tmp_path), "--gateways", "1"])
    assert capsys.readouterr().out == "1969-12-31 20:30:00\thall\t1\t-1.112\t2999\n"


def test_finish_mode_resumes_drained_job_from_checkpoint(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        build_arrow_table("arrival_log", parse_log_script("a1")),
        tmp_path / "in" / "1.parquet",
    )
    path_args = [
        f"--{name}={tmp_path / name[:2]}" for name in ("input", "output", "checkpoint")
    ]
    for mode, n_rows in [("drain", 0), ("finish", 2), ("finish", 2)]:
        sliding_members.main([*path_args, "--mode", mode])
        assert pq.read_table(tmp_path / "ou").num_rows == n_rows


def test_resumable_run_requires_checkpoint():
    with pytest.raises(SystemExit):
        session_split.main(["--input", "anywhere", "--mode", "drain"])


@pytest.mark.parametrize(
    "kind, raw, table, n_rows",
    [
        ("room-windows", "room_readings", RoomWindowTable, 2),
        ("room-rollups", "room_readings", RoomRollupTable, 4),
        ("sessions", "arrival_log", SessionTable, 1),
    ],
)
def test_load_table_writes_to_target_table(spark, tmp_path, kind, raw, table, n_rows):
    Dataset.write(
        tmp_path, room_readings=READINGS, arrival_log=parse_log_script("a1 b6")
    )
    load_table.main(
        [kind, f"--input={tmp_path}/{raw}.parquet", f"--table={tmp_path}/table"]
    )
    assert table(Folder(spark, tmp_path / "table")).read().count() == n_rows


def test_report_accepts_parameters_as_cli_options(spark, tmp_path, capsys):
    dataset = Dataset.write(tmp_path, arrival_log=parse_log_script("a0 b900"))
    run_report(["session_gap_sweep", "--data", dataset.path, "--gaps", "5ms", "1s"])
    output_lines = capsys.readouterr().out.splitlines()
    assert sorted(output_lines) == ["1000\t1\t0\t2\t1900.0", "5\t2\t2\t1\t5.0"]
