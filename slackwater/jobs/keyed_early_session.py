"""Emit early and final session results per key, each with its trigger reason and watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, KEY_GAP_MS
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns

EMISSION_COLUMNS = ["start_ms", "end_ms", "n", "n_new", "reason", "watermark_ms"]


def build(
    keys: Sequence[str] = ("rec_key",),
    gap_ms: int = KEY_GAP_MS,
    marker: str = "is_last",
) -> StreamJob:
    """Build a job that appends one row per emission and keeps state only for open sessions.

    ``marker`` is a SQL predicate that identifies the records that trigger an early result.
    """
    format_output = columns(*keys, *EMISSION_COLUMNS)

    def build_writer(run: JobRun) -> DataStreamWriter:
        sessions = TriggeredSessions(gap_ms, keys, trigger=Trigger(marker=expr(marker)))
        return TriggeredStream(
            run, sessions, SourceWatermarkPolicy(), format_output
        ).writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def keyed_early_session_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored arrival log through the job, stopping and restarting halfway.

    Returns:
        One row per emission: the session's ``rec_key``, ``start_ms``, ``end_ms`` and record count
        ``n`` at emission time, newly emitted record count ``n_new``, trigger ``reason`` and
        triggering ``watermark_ms`` (null at the end of input).
    """
    return build().replay(spark, data_dir, deliveries=deliveries, restart=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument(
        "--keys", nargs="+", default=["rec_key"], help="the key columns"
    )
    parser.add_duration("gap", KEY_GAP_MS, "the pause that ends a session")
    parser.add_argument(
        "--marker", default="is_last", help="SQL condition that marks a record"
    )
    args = parser.parse(argv)
    launch_job(build(args.keys, args.gap_ms, args.marker), args)


if __name__ == "__main__":
    main()
