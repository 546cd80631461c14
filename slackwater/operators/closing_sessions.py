"""Append-mode sessionization for streams whose records arrive within the watermark."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slackwater.functions.event_time import MAX_TIMESTAMP_MS, saturating_add
from slackwater.functions.measures import Measures
from slackwater.operators.sessions import merge_sessions, sessionize
from slackwater.operators.triggers import StepResult, WindowOperator
from slackwater.operators.watermarks import WatermarkHistory


@dataclass(frozen=True, eq=False)
class AppendModeSessionizer(WindowOperator):
    """Emits each session once, when it closes, using a watermark that advances between batches.

    As in Spark's ``session_window``, a record is dropped if its own interval has closed. Arrival
    order is thus irrelevant, so unlike ``TriggeredSessions`` this needs no sequential step and runs
    entirely in the JVM. Unlike Spark's streaming sessions, it distributes a key across many tasks.
    The output has the same schema as ``sessionize``.
    """

    gap_ms: int
    keys: Sequence[str] = ()
    measures: Measures = field(default_factory=dict)

    def advance(
        self,
        records: DataFrame,
        history: WatermarkHistory,
        until: int = MAX_TIMESTAMP_MS,
        held: DataFrame | None = None,
    ) -> StepResult:
        on_time_records = records.filter(
            saturating_add(col("ts_ms"), self.gap_ms - 1) > history.since
        )
        sessions = sessionize(on_time_records, self.gap_ms, self.keys, self.measures)
        if held is not None:
            all_sessions = sessions.unionByName(held)
            sessions = merge_sessions(
                all_sessions, self.gap_ms, self.keys, self.measures
            )
        is_closed = col("end_ms") - 1 <= until
        return StepResult(
            sessions.filter(is_closed), sessions.filter(~is_closed), sessions
        )
