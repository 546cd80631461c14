"""Persisted result tables, updated incrementally from batch loads or streaming emissions.

Loads must arrive in ``seq`` order. An out-of-order load raises an error.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, KEY_GAP_MS, ROOM_WINDOW_MS
from slackwater.functions.event_time import HOUR, MINUTE, period_index
from slackwater.functions.measures import (
    count_where,
    maximum,
    merge_measures,
    with_count,
)
from slackwater.functions.temperature import temperature_sum_measures
from slackwater.operators.ordered import RangePartitioner
from slackwater.operators.reuse import cached
from slackwater.operators.sessions import merge_sessions, sessionize
from slackwater.operators.triggered_sessions import as_changelog
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.windows import aggregate_windows, roll_up_windows, tumbling
from slackwater.plans.early_sessions import build_early_sessions
from slackwater.plans.live_sessions import SESSION_COLUMNS
from slackwater.plans.room_windows import as_room_averages
from slackwater.sinks.folders import Folder, create_scratch_folder
from slackwater.sinks.versioned import VersionedTable, partition_of
from slackwater.sources.feeds import timed_records, usable_readings
from slackwater.sources.loads import AppliedRanges, deduplicate_load
from slackwater.sources.tables import ARRIVAL_LOG, ROOM_READINGS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream

ROLLUP_SIZES_MS = (ROOM_WINDOW_MS, MINUTE, HOUR)

# Sentinel period for the few sessions that cross an hour boundary.
SPANNING_PERIOD = -1
# When creating a table, increase this until one bucket of one period is cheap to rewrite.
KEY_BUCKETS = 4


class RoomWindowTable:
    """Room averages, stored as window totals so that late readings can update them.

    The table is partitioned by two-minute period and bucketed by room.
    """

    def __init__(self, folder: Folder, buckets: int = KEY_BUCKETS):
        schema = "location string, start_ms bigint, n bigint, sum_temp_f double, last_seq bigint"
        self.table = VersionedTable(
            folder, schema, _partition_for_start(2 * MINUTE), "location", buckets
        )

    def upsert(self, load: DataFrame) -> None:
        """Upsert the next load of raw readings in ``seq`` order. Replaying a load is a no-op."""
        measures = {**temperature_sum_measures(), "last_seq": maximum("seq")}
        new_readings, applied_ranges = deduplicate_load(
            usable_readings(load), self.table.loads()
        )
        readings = new_readings.drop("gateway_id").distinct()
        changes = aggregate_windows(
            readings, tumbling(ROOM_WINDOW_MS), ["location"], measures
        )

        def merge_rows(df: DataFrame) -> DataFrame:
            return df.groupBy("location", "start_ms").agg(
                *merge_measures(with_count(measures))
            )

        _merge_load(
            self.table, changes, array(self.table.partition), merge_rows, applied_ranges
        )

    def read(self) -> DataFrame:
        """Return each room's window averages with the last ``seq`` included in each."""
        return as_room_averages(self.table.read(), "last_seq")


class SessionTable:
    """Complete sessions per key, extended or merged as later records arrive."""

    def __init__(
        self, folder: Folder, gap_ms: int = KEY_GAP_MS, buckets: int = KEY_BUCKETS
    ):
        self.table = _build_session_table(
            folder, "n_markers bigint, last_seq bigint", buckets
        )
        self.gap_ms = gap_ms

    def merge(self, load: DataFrame) -> None:
        """Merge the next load of an arrival log in ``seq`` order. Replaying a load is a no-op."""
        measures = {
            "n_markers": count_where(col("is_last")),
            "last_seq": maximum("seq"),
        }
        new_records, applied_ranges = deduplicate_load(
            timed_records(load), self.table.loads()
        )
        changes = sessionize(new_records, self.gap_ms, ["rec_key"], measures)

        def merge_rows(df: DataFrame) -> DataFrame:
            return merge_sessions(df, self.gap_ms, ["rec_key"], measures)

        candidate_partitions = transform(
            _candidate_periods(), self.table.partition_within
        )
        _merge_load(
            self.table, changes, candidate_partitions, merge_rows, applied_ranges
        )

    def read(self) -> DataFrame:
        """Return the sessions from all loads merged so far."""
        return self.table.read()


class CurrentSessionTable:
    """The latest emission of each session. Session bounds can change, so they are not a stable key."""

    def __init__(self, folder: Folder, buckets: int = KEY_BUCKETS):
        self.table = _build_session_table(folder, "n_emissions bigint", buckets)

    def apply(self, changelog: DataFrame, batch_id: int) -> None:
        """Apply a batch of ``as_changelog`` rows, skipping batches that were already applied."""
        if (
            last_batch_id := self.table.version()
        ) is not None and batch_id <= last_batch_id:
            return
        is_retraction = (col("change_type") == "retract").alias("is_retraction")
        with cached(
            changelog.select(*SESSION_COLUMNS, "n_emissions", is_retraction)
        ) as changes:
            affected_partitions = changes.agg(
                collect_set(self.table.partition)
            ).first()[0]
            current_sessions = (
                self.table.read(affected_partitions)
                .unionByName(changes, allowMissingColumns=True)
                .groupBy(*SESSION_COLUMNS)
                .agg(
                    F.min("n_emissions").alias("n_emissions"),
                    count_if("is_retraction").alias("n_retractions"),
                )
                .filter(col("n_retractions") == 0)
                .drop("n_retractions")
            )
            self.table.replace(current_sessions, batch_id, affected_partitions)

    def read(self) -> DataFrame:
        """Return one row per emitted session."""
        return self.table.read()


class RoomRollupTable:
    """Room averages at several resolutions, each rolled up from the next finer one for consistency."""

    def __init__(self, folder: Folder):
        schema = "size_ms bigint, location string, start_ms bigint, n bigint, avg_temp_c double"
        self.table = VersionedTable(folder, schema, _partition_for_start(HOUR))

    def backfill(self, readings: DataFrame) -> None:
        """Overwrite every hour present in ``readings``, which must contain all data for those hours."""
        finest_size_ms, *coarser_sizes_ms = ROLLUP_SIZES_MS
        keys = ["location"]
        measures = temperature_sum_measures()
        valid_readings = usable_readings(readings)
        rollup = aggregate_windows(
            valid_readings, tumbling(finest_size_ms), keys, measures
        )
        all_rollups = rollup.withColumn("size_ms", lit(finest_size_ms).cast("bigint"))
        for size_ms in coarser_sizes_ms:
            rollup = roll_up_windows(rollup, tumbling(size_ms), keys, measures)
            all_rollups = all_rollups.unionByName(
                rollup.withColumn("size_ms", lit(size_ms))
            )
        averages = as_room_averages(all_rollups, "size_ms")
        version = self.table.version() or 0
        if version:
            averages = averages.unionByName(self._other_hours(valid_readings))
        self.table.replace(averages, version + 1)

    def read(self) -> DataFrame:
        """Return the averages for all hours at every resolution."""
        return self.table.read()

    def _other_hours(self, readings: DataFrame) -> DataFrame:
        """Return stored rows in the affected partitions whose hours are absent from ``readings``."""
        hours = readings.select(
            period_index(col("ts_ms"), HOUR).alias("hour")
        ).distinct()
        affected_partitions = hours.agg(collect_set(partition_of(col("hour")))).first()[
            0
        ]
        is_replaced = period_index(col("start_ms"), HOUR) == col("hour")
        return self.table.read(affected_partitions).join(
            hours, is_replaced, "left_anti"
        )


def room_window_upsert(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Upsert the stored readings into a ``RoomWindowTable`` as incremental loads.

    Returns:
        One row per ``location`` and window ``start_ms``, with ``n``, ``avg_temp_c`` and the
        ``last_seq`` included in the window. Rows with the same ``seq`` are counted once.
    """
    table = RoomWindowTable(create_scratch_folder(spark, "room-windows"))
    for load in split_into_loads(ROOM_READINGS.read(spark, data_dir), loads):
        table.upsert(load)
    return table.read()


def session_table_merge(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Merge the stored log into a ``SessionTable`` as incremental loads.

    Returns:
        One row per session: ``rec_key``, ``start_ms``, ``end_ms``, the record count ``n``, the
        marker count ``n_markers`` and ``last_seq``.
    """
    table = SessionTable(create_scratch_folder(spark, "sessions"))
    for load in split_into_loads(ARRIVAL_LOG.read(spark, data_dir), loads):
        table.merge(load)
    return table.read()


def current_sessions_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Stream the log and apply its early session results to a ``CurrentSessionTable``.

    Returns:
        One row per session: ``rec_key``, ``start_ms``, ``end_ms``, the record count ``n`` and
        ``n_emissions``, the number of emissions that included any of its records.
    """
    table = CurrentSessionTable(create_scratch_folder(spark, "current-sessions"))

    def build_query(run: JobRun) -> DataStreamWriter:
        stream = TriggeredStream(
            run,
            build_early_sessions(),
            SourceWatermarkPolicy(),
            as_changelog,
            sink=table.apply,
        )
        return stream.writer(run.stream().drop("rec_value"))

    log_folder = Folder(spark, ARRIVAL_LOG.path(data_dir))
    job = StreamJob(ARRIVAL_LOG, build_query, ignores=["rec_value"])
    job.replay_into(log_folder, output=None, deliveries=deliveries)
    return table.read()


def room_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a ``RoomRollupTable`` from the stored readings.

    Returns:
        One row per window ``size_ms``, ``location`` and ``start_ms``, with the reading count ``n``
        and ``avg_temp_c``.
    """
    table = RoomRollupTable(create_scratch_folder(spark, "room-rollups"))
    table.backfill(ROOM_READINGS.read(spark, data_dir))
    return table.read()


def split_into_loads(df: DataFrame, num_loads: int) -> Iterator[DataFrame]:
    """Split ``df`` by ``seq`` range into ``num_loads`` loads of roughly equal size."""
    for boundary in map(int, RangePartitioner(df, "seq", num_loads).cuts):
        yield df.filter(col("seq") < boundary)
        df = df.filter(col("seq") >= boundary)
    yield df


def _partition_for_start(period_ms: int) -> Column:
    return partition_of(period_index(col("start_ms"), period_ms))


def _build_session_table(
    folder: Folder, measures_ddl: str, buckets: int
) -> VersionedTable:
    schema = f"rec_key bigint, start_ms bigint, end_ms bigint, n bigint, {measures_ddl}"
    within_hour = period_index(col("start_ms"), HOUR) == period_index(
        col("end_ms"), HOUR
    )
    period = when(within_hour, _partition_for_start(HOUR)).otherwise(SPANNING_PERIOD)
    return VersionedTable(folder, schema, period, "rec_key", buckets)


def _candidate_periods() -> Column:
    """Return the periods that may contain sessions overlapping or adjacent to the row's session."""
    hours = sequence(
        period_index(col("start_ms"), HOUR), period_index(col("end_ms"), HOUR)
    )
    return array_append(transform(hours, partition_of), SPANNING_PERIOD)


def _merge_load(
    table: VersionedTable,
    changes: DataFrame,
    candidate_partitions: Column,
    merge_rows: Callable[[DataFrame], DataFrame],
    applied_ranges: AppliedRanges,
) -> None:
    """Merge ``changes`` into ``table``, reading and rewriting only their ``candidate_partitions``.

    The new version number is the last ``seq`` in ``applied_ranges``.
    """
    with cached(changes):
        affected_partitions = (
            changes.select(explode(candidate_partitions))
            .agg(collect_set("col"))
            .first()[0]
        )
        if affected_partitions:
            merged_rows = merge_rows(
                table.read(affected_partitions).unionByName(changes)
            )
            table.replace(
                merged_rows, applied_ranges[-1][1], affected_partitions, applied_ranges
            )
