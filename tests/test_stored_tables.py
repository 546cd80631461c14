"""Test stored tables with late, replayed and failed loads, and their underlying folders."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from slackwater.functions.event_time import HOUR
from slackwater.plans.stored_tables import (
    CurrentSessionTable,
    RoomRollupTable,
    RoomWindowTable,
    SessionTable,
)
from slackwater.sinks.folders import Folder, temporary_folder
from slackwater.sinks.versioned import NUM_PARTITIONS, VersionedTable
from tests.datasets import build_arrow_table, assert_same_rows, parse_log_script


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


def readings(spark, *rows):
    full_rows = [(seq, 1, None, temp, time) for seq, temp, time in rows]
    return spark.createDataFrame(build_arrow_table("room_readings", full_rows))


def test_upsert_applies_late_readings_and_is_idempotent(spark, folder):
    first_df = readings(spark, (1, 30.0, 0), (2, 32.0, HOUR))
    second_df = readings(spark, (2, 32.0, HOUR), (3, 34.0, 1), (3, 34.0, 1))
    for batch_df in (first_df, second_df, second_df, first_df):
        RoomWindowTable(folder).upsert(batch_df)
    stored_df = RoomWindowTable(folder).read()
    assert_same_rows(stored_df, [(None, 0, 2, 0.0, 3), (None, HOUR, 1, 0.0, 2)])
    assert folder.numbered("version") == [2, 3]
    assert (folder / "version=3").numbered("part") == [0]


def test_late_reading_rewrites_only_affected_bucket(spark, folder):
    def build_batch(rooms, first_seq):
        rows = [
            (seq, 1, f"room-{room}", 32.0, 0)
            for seq, room in enumerate(rooms, first_seq)
        ]
        return spark.createDataFrame(build_arrow_table("room_readings", rows))

    RoomWindowTable(folder, buckets=8).upsert(build_batch(range(80), 0))
    reopened = RoomWindowTable(folder, buckets=3)
    reopened.upsert(build_batch([5], 80))
    assert spark.read.parquet((folder / "version=80").path).count() < 20
    unchanged_rows = [
        (f"room-{room}", 0, 1, 0.0, room) for room in range(80) if room != 5
    ]
    assert_same_rows(reopened.read(), [*unchanged_rows, ("room-5", 0, 2, 0.0, 80)])


def test_upsert_rejects_out_of_order_batch(spark, folder):
    table = RoomWindowTable(folder)
    for seq in (1, 9):
        table.upsert(readings(spark, (seq, 32.0, 0)))
    with pytest.raises(ValueError, match="seq 5 is out of order"):
        table.upsert(readings(spark, (5, 32.0, 0), (10, 32.0, 0)))
    assert_same_rows(table.read(), [(None, 0, 2, 0.0, 9)])


def test_batch_merges_stored_sessions_across_hour_boundary(spark, folder):
    log = parse_log_script(f"a{HOUR - 6} c{HOUR + 4}* z{5 * HOUR} b{HOUR - 1}")
    table = SessionTable(folder)
    for batch in (log[:3], log[3:], log):
        table.merge(spark.createDataFrame(build_arrow_table("arrival_log", batch)))
    assert_same_rows(
        table.read(),
        [(1, HOUR - 6, HOUR + 9, 3, 1, 3), (1, 5 * HOUR, 5 * HOUR + 5, 1, 0, 2)],
    )


def test_emission_replaces_contained_sessions_but_not_overlapping_ones(spark, folder):
    def build_changelog(values):
        columns = "rec_key, start_ms, end_ms, n, n_emissions, change_type"
        return spark.sql(f"SELECT * FROM VALUES {values} AS changes({columns})")

    first_df = build_changelog("(1, 0, 12, 3, 1, 'add'), (1, 10, 15, 1, 1, 'add')")
    second_df = build_changelog(
        "(1, 10, 15, 1, 2, 'retract'), (1, 10, 18, 2, 2, 'add')"
    )
    table = CurrentSessionTable(folder)
    for batch_id, changes_df in [
        (0, first_df),
        (1, second_df),
        (1, second_df),
        (0, first_df),
    ]:
        table.apply(changes_df, batch_id)
    assert_same_rows(table.read(), [(1, 0, 12, 3, 1), (1, 10, 18, 2, 2)])


def test_rollup_rerun_overwrites_only_affected_hours(spark, folder):
    table = RoomRollupTable(folder)
    hours = (0, HOUR, NUM_PARTITIONS * HOUR)
    unchanged_rows = [(3, 32.0, hours[1]), (4, 32.0, hours[2])]
    table.backfill(readings(spark, (1, 50.0, 0), (2, 50.0, 70_000), *unchanged_rows))
    table.backfill(readings(spark, (1, 32.0, 0)))
    assert_same_rows(
        table.read(),
        [
            (size, None, start, 1, 0.0)
            for size in (3000, 60_000, HOUR)
            for start in hours
        ],
    )


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder, "id bigint", col("id") % 2)
    table.replace(spark.range(4), version=1)
    with pytest.raises(PySparkException):
        table.replace(spark.range(4).selectExpr("10 div id AS id"), version=2)
    with pytest.raises(ValueError):
        table.replace(spark.range(1), version=1)
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])

    table.replace(spark.range(6, 7), version=2)
    assert_same_rows(table.read(), [(1,), (3,), (6,)])
    assert table.superseded() == [f"{folder.path}/version=1/part=0"]


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.path.startswith(
            Folder(spark, spark.conf.get("spark.checkpoint.dir")).path
        )
        assert temp_dir.exists()
    assert not temp_dir.exists()


def test_discard_preserves_preexisting_folder(spark, tmp_path):
    Folder(spark, tmp_path).create().discard()
    assert tmp_path.exists()
