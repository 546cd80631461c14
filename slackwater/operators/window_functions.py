"""Apply user-defined Python functions to whole windows, for logic that aggregates cannot express."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, saturating_add
from slackwater.functions.keys import null_safe_join_key
from slackwater.functions.measures import Measure, members
from slackwater.operators.scan import scan_groups, repartition_by_keys
from slackwater.operators.sessions import with_session_start
from slackwater.operators.stretches import SessionGroups, with_record_interval
from slackwater.operators.triggers import StepResult, WindowOperator
from slackwater.operators.watermarks import WatermarkHistory
from slackwater.operators.windows import FixedWindows


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined function that produces zero or more rows per window.

    Attributes:
        calculate: Called as ``calculate(window, rows)`` and yields tuples that match ``schema``.
            ``window`` is a named tuple of the keys, ``start_ms`` and ``end_ms``. ``rows`` is an
            iterator of named tuples, so only what the function retains is held in memory.
        schema: The output schema, as DDL. The window's own columns are added to it.
        reads: The input columns of ``rows``, which is sorted by them from left to right.
        by_value: Pass each distinct combination of ``reads`` once, with its count ``n``. The
            function then yields values rather than rows: its schema includes ``reads``, and each
            tuple is joined back to the records with that value. The count and join are distributed,
            so a task scans only a window's distinct values, however large the window is.
    """

    calculate: Callable[[tuple, Iterator[tuple]], Iterable[tuple]]
    schema: str
    reads: Sequence[str]
    by_value: bool = False

    def over(
        self, df: DataFrame, keys: Sequence[str] = (), *, is_spread: bool = False
    ) -> DataFrame:
        """Apply the function to rows that already have ``start_ms`` and ``end_ms`` columns."""
        window_columns = ["start_ms", "end_ms", *keys]
        if not self.by_value:
            return self._scan(df, window_columns, self.reads, is_spread)
        group_columns = [*self.reads, *window_columns]
        value_counts = df.groupBy(*group_columns).agg(count("*").alias("n"))
        results = self._scan(
            value_counts, window_columns, [*self.reads, "n"], is_spread=False
        )
        join_keys = null_safe_join_key(group_columns)
        results = results.withColumns(join_keys).drop(*group_columns)
        return df.withColumns(join_keys).join(results, list(join_keys)).drop(*join_keys)

    def over_windows(
        self, records: DataFrame, windows: FixedWindows, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the function to each tumbling or sliding window of a table."""
        return self.over(
            windows.assign(records).withColumn("end_ms", windows.end()), keys
        )

    def over_sessions(
        self, records: DataFrame, gap_ms: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the function to each session of a table."""
        session_groups = SessionGroups(
            with_record_interval(records, gap_ms), gap_ms, keys
        )
        partition_keys = ["stretch", *keys]
        partitioned = repartition_by_keys(
            session_groups.number(records, col("ts_ms")), partition_keys
        )
        session_end = F.max(saturating_add(col("ts_ms"), gap_ms)).over(
            Window.partitionBy(*partition_keys, "start_ms")
        )
        sessionized = with_session_start(
            partitioned, gap_ms, partition_keys
        ).withColumn("end_ms", session_end)
        return self.over(sessionized.drop("stretch"), keys, is_spread=True)

    def collected(self) -> dict[str, Measure]:
        """Return the member list measure that a triggered operator needs for ``over_emissions``."""
        return {"members": members(*self.reads)}

    def over_emissions(
        self, emissions: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the function to each emission of a triggered operator, including early and late ones.

        The function's ``window`` and the result also have the emission's ``n``, ``reason`` and
        ``watermark_ms``. An emission's members are already co-located, so no shuffle is needed.
        """
        emission_keys = [*keys, "n", "reason", "watermark_ms"]
        member_rows = emissions.select(
            *emission_keys, "start_ms", "end_ms", inline("members")
        )
        return self.over(member_rows, emission_keys, is_spread=True)

    def _scan(
        self,
        df: DataFrame,
        window_columns: Sequence[str],
        columns: Sequence[str],
        is_spread: bool,
    ) -> DataFrame:
        calculate = self.calculate
        window_type = namedtuple("Window", window_columns)
        row_type = namedtuple("Member", columns)

        def apply_to_group(key: tuple, group: Iterator[tuple]) -> Iterable[tuple]:
            return calculate(window_type._make(key), map(row_type._make, group))

        return scan_groups(
            df,
            window_columns,
            self.reads,
            columns,
            apply_to_group,
            self.schema,
            is_spread=is_spread,
        )


def buffer_windows(
    records: DataFrame,
    windows: FixedWindows,
    history: WatermarkHistory,
    held: DataFrame | None,
) -> DataFrame:
    """Return the rows buffered in ``held``, plus one row per record and window open at its arrival."""
    windowed = windows.assign(history.stamp(records))
    accepted = windowed.filter(windows.last_instant() > col("met_ms")).drop("met_ms")
    return accepted if held is None else accepted.unionByName(held)


@dataclass(frozen=True)
class BufferedWindows(WindowOperator):
    """Buffers the records of fixed windows and applies a function to each window as it closes.

    With ``distinct``, records are deduplicated on all columns.
    """

    windows: FixedWindows
    function: WindowFunction
    keys: Sequence[str] = ()
    distinct: bool = False

    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        window_max_ts = self.windows.last_instant()
        buffered = buffer_windows(records, self.windows, history, held)
        if self.distinct:
            buffered = buffered.distinct()
        closed = buffered.filter(window_max_ts <= until).withColumn(
            "end_ms", self.windows.end()
        )
        return StepResult(
            self.function.over(closed, self.keys),
            buffered.filter(window_max_ts > until),
            buffered,
        )
