"""Emit non-keyed session windows at end of input, so any record can still merge two sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import FEED_GAP_MS
from slackwater.functions.labels import SESSION_LINE, record_label_measures
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.closing_sessions import AppendModeSessionizer
from slackwater.operators.watermarks import EndOfInputPolicy
from slackwater.sources.feeds import timed_records
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def build(gap_ms: int = FEED_GAP_MS) -> StreamJob:
    """Build a job that ignores source watermarks, making sessions independent of arrival order."""

    def build_writer(run: JobRun) -> DataStreamWriter:
        sessions = AppendModeSessionizer(gap_ms, measures=record_label_measures())
        stream = TriggeredStream(run, sessions, EndOfInputPolicy(), SESSION_LINE.render)
        return stream.writer(timed_records(run.stream()))

    return StreamJob(ARRIVAL_LOG, build_writer)


def session_bridge_job(
    spark: SparkSession, data_dir: str, deliveries: int = 1
) -> DataFrame:
    """Replay the stored log and return the job's output.

    No session closes before end of input, so a single micro-batch is sufficient.

    Returns:
        One row per session: ``start_ms``, ``end_ms``, record count ``n`` and formatted ``line``.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_duration("gap", FEED_GAP_MS, "the pause that ends a session")
    parser.set_defaults(deliveries=1)
    args = parser.parse(argv)
    launch_job(build(args.gap_ms), args)


if __name__ == "__main__":
    main()
