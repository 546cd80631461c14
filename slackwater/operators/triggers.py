"""Window triggers and the operator interface shared by batch and streaming execution."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from slackwater.functions.event_time import MAX_TIMESTAMP_MS
from slackwater.operators.watermarks import WatermarkHistory, WatermarkPolicy

EARLY = "early"
ON_TIME = "on_time"
LATE = "late"


@dataclass(frozen=True, eq=False)
class Trigger:
    """Defines when a window emits: by default once, when the watermark reaches its max timestamp.

    Emissions are cumulative, covering all records in the window so far. A window with no new
    records since its last emission does not emit again, even when it closes.

    Attributes:
        marker: Records matching this predicate trigger an ``early`` emission, at the first
            watermark advance after their arrival that reaches their time.
        lateness_ms: The allowed lateness: how long a closed window is retained. Each record
            accepted in that time immediately triggers a ``late`` emission.
        marker_time: The column that holds a marker's time. With ``met_ms``, the watermark at
            arrival, a marker fires on the next watermark advance.
    """

    marker: Column | None = None
    lateness_ms: int = 0
    marker_time: str = "ts_ms"

    def __post_init__(self) -> None:
        if self.lateness_ms < 0:
            raise ValueError("the allowed lateness cannot be negative")


class StepResult(NamedTuple):
    """The result of processing one batch of a feed.

    Attributes:
        emitted: The results to publish.
        held: The state of unfinished windows, to pass to the next step.
        shared: The upstream DataFrame of both outputs, worth caching if both are used.
    """

    emitted: DataFrame
    held: DataFrame
    shared: DataFrame


class WindowOperator(ABC):
    """A watermark-driven window operator that processes a whole table or one micro-batch at a time."""

    @abstractmethod
    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        """Add ``records`` to the previous state, ``held``, and advance the watermark to ``until``."""

    def backfill(self, feed: DataFrame, policy: WatermarkPolicy) -> DataFrame:
        """Return everything that streaming the stored ``feed`` would emit, including at end of input."""
        return self.advance(policy.records(feed), policy.history(feed)).emitted


def with_emit_trigger(emissions: DataFrame, history: WatermarkHistory) -> DataFrame:
    """Add each emission's triggering row as ``emit_seq`` and its watermark as ``watermark_ms``.

    A late emission uses its record's ``late_seq`` and is due at that record's arrival watermark.
    Other emissions are triggered by the first watermark to reach their ``due_ms``.
    """
    is_late = col("reason") == LATE
    trigger_columns = {
        "emit_seq": when(is_late, col("late_seq")).otherwise(col("emit_seq")),
        "watermark_ms": when(is_late, col("due_ms")).otherwise(col("watermark_ms")),
    }
    return (
        history.release(emissions)
        .withColumns(trigger_columns)
        .drop("due_ms", "late_seq")
    )
