"""Emit an unkeyed session early when the watermark reaches a marker; re-emit if it gains records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, KEY_GAP_MS
from slackwater.functions.labels import EARLY_SESSION_LINE, record_label_measures
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def build(marker: str = "is_last", gap_ms: int = KEY_GAP_MS) -> StreamJob:
    """Build a job that sessionizes under one global key and lists a session's records per emission.

    ``marker`` is a SQL predicate that identifies the records that trigger an early result.
    """

    def build_writer(run: JobRun) -> DataStreamWriter:
        trigger = Trigger(marker=expr(marker))
        sessions = TriggeredSessions(
            gap_ms, measures=record_label_measures(), trigger=trigger
        )
        stream = TriggeredStream(
            run, sessions, SourceWatermarkPolicy(), EARLY_SESSION_LINE.render
        )
        return stream.writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def early_session_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored log through the job in arrival order.

    Returns:
        One row per emission: the session's ``start_ms``, ``end_ms``, record count ``n`` and
        formatted ``line`` at emission time.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument(
        "--marker", default="is_last", help="SQL condition that marks a record"
    )
    parser.add_duration("gap", KEY_GAP_MS, "the pause that ends a session")
    args = parser.parse(argv)
    launch_job(build(args.marker, args.gap_ms), args)


if __name__ == "__main__":
    main()
