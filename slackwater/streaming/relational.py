"""Query a stream as a table with a ``rowtime`` column, using the DataFrame API or Spark SQL."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    raise_error,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, duration_ms
from slackwater.operators.triggers import StepResult, WindowOperator
from slackwater.operators.watermarks import WatermarkHistory
from slackwater.operators.window_functions import buffer_windows
from slackwater.operators.windows import FixedWindows, sliding
from slackwater.streaming.builtin import (
    END_OF_INPUT_MS,
    LATEST_CLOSE_MS,
    with_closing_time,
)
from slackwater.streaming.run import END_OF_INPUT, JobRun

Transform = Callable[[DataFrame], DataFrame]

# Grouping columns for a windowed table query: the window's bounds and its closing time.
WINDOW = ("window", "closes_at")

_DURATION_PATTERN = r"\s*'(\d+ (?:millisecond|second|minute|hour|day)s?)'\s*"
WINDOW_CALL = re.compile(
    rf"\bwindow\s*\(\s*rowtime\s*,{_DURATION_PATTERN}(?:,{_DURATION_PATTERN})?\)", re.I
)


@dataclass(frozen=True)
class TableQuery:
    """A query over a table with a ``rowtime`` column.

    If ``windows`` is set, each row appears once per window and ``answer`` groups by ``WINDOW``.
    Otherwise, ``answer`` is any query that supports append mode with a watermark on ``rowtime``.
    """

    answer: Transform
    windows: FixedWindows | None = None


def sql_query(view_name: str, sql: str) -> TableQuery:
    """Build a query that registers its input as the temporary view ``view_name`` and runs ``sql``.

    A single SELECT that groups by ``window(rowtime, size[, slide])`` is rewritten to use a
    precomputed window column, which supports pre-epoch windows and explicitly declared watermarks.
    """
    windows = None
    window_calls = set(WINDOW_CALL.findall(sql.lower()))
    clauses = re.findall(r"\b(select|group(?=\s+by\s+(?!all\b)))\b", sql.lower())
    if len(window_calls) == 1 and clauses == ["select", "group"]:
        size, slide = window_calls.pop()
        windows = sliding(duration_ms(size), duration_ms(slide or size))
        sql = re.sub(
            r"(?i)\bgroup\s+by\b", "GROUP BY closes_at,", WINDOW_CALL.sub("window", sql)
        )

    def run_sql(df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(view_name)
        return df.sparkSession.sql(sql)

    return TableQuery(run_sql, windows)


def publish_query(
    run: JobRun, to_feed: Transform, query: TableQuery, delay_ms: int = 0
) -> DataStreamWriter:
    """Build a writer that applies ``query`` to the run's input and appends the results to its sink.

    Event times outside the timestamp range raise an error. If the query declares no windows, so do
    times before the epoch or after ``LATEST_CLOSE_MS``, since Spark's watermark would lose them.

    Args:
        run: The job's input, output and checkpoint.
        to_feed: Selects the table's columns from the raw rows; ``ts_ms`` becomes ``rowtime``.
        query: The query to run.
        delay_ms: How far the watermark lags the maximum event time.
    """
    stream = run.until_end(to_feed(run.stream()))
    if query.windows:
        windowed_df = with_closing_time(stream, query.windows, delay_ms)
        table = _as_table(windowed_df, query)
        watermark_col = "closes_at"
    else:
        table = _with_native_watermark(stream, delay_ms)
        watermark_col = "rowtime"
    # observe() blocks predicate pushdown, so the end-of-input row always reaches the watermark.
    observed_df = table.observe("table", count("*").alias("rows"))
    is_before_end = col(watermark_col) < timestamp_millis(lit(END_OF_INPUT_MS))
    return run.publish(query.answer(observed_df.filter(is_before_end)))


@dataclass(frozen=True)
class QueryOnClose(WindowOperator):
    """Buffers rows by window and evaluates the query on each window when a watermark closes it.

    That watermark is available to the query as ``watermark_ms``, which is null at end of input.
    """

    query: TableQuery

    def __post_init__(self) -> None:
        if self.query.windows is None:
            raise ValueError("the query must group by one tumbling or sliding window")

    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        close_ms = self.query.windows.last_instant()
        rows = buffer_windows(records, self.query.windows, history, held)
        closed = history.release(
            rows.filter(close_ms <= until).withColumn("due_ms", close_ms)
        )
        df = closed.withColumn("closes_at", timestamp_millis("due_ms")).drop(
            "due_ms", "seq"
        )
        return StepResult(
            self.query.answer(_as_table(df, self.query)),
            rows.filter(close_ms > until),
            rows,
        )


def _as_table(windowed_df: DataFrame, query: TableQuery) -> DataFrame:
    bounds = {"start": col("start_ms"), "end": query.windows.end()}
    window = struct(
        *(timestamp_millis(bound).alias(name) for name, bound in bounds.items())
    )
    table = windowed_df.withColumns(
        {"rowtime": timestamp_millis("ts_ms"), "window": window}
    )
    return table.drop("ts_ms", "start_ms")


def _with_native_watermark(df: DataFrame, delay_ms: int) -> DataFrame:
    ts_ms = col("ts_ms")
    error_message = format_string(
        "time %d needs a query that groups by one fixed window", ts_ms
    )
    validated_ms = (
        when(col(END_OF_INPUT), END_OF_INPUT_MS)
        .when(ts_ms.between(0, LATEST_CLOSE_MS), ts_ms)
        .otherwise(raise_error(error_message))
    )
    table = df.withColumn("rowtime", timestamp_millis(validated_ms)).drop(
        "ts_ms", END_OF_INPUT
    )
    return table.withWatermark("rowtime", f"{delay_ms} milliseconds")
