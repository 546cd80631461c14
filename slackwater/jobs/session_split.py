"""List whole-feed sessions as declared watermarks close them; a closed session never reopens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, FEED_GAP_MS
from slackwater.functions.labels import SESSION_LINE, record_label_measures
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def build(gap_ms: int = FEED_GAP_MS) -> StreamJob:
    """Build a job in which a watermark can split what would otherwise be a single session.

    A record that arrives too late to merge two sessions is still added to the open one.
    """

    def build_writer(run: JobRun) -> DataStreamWriter:
        sessions = TriggeredSessions(gap_ms, measures=record_label_measures())
        return TriggeredStream(
            run, sessions, SourceWatermarkPolicy(), SESSION_LINE.render
        ).writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def session_split_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored log in arrival order and return the job's output.

    Returns:
        One row per closed session: ``start_ms``, ``end_ms``, record count ``n`` and formatted
        ``line``. Sessions may be adjacent or overlap.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_duration("gap", FEED_GAP_MS, "the pause that ends a session")
    args = parser.parse(argv)
    launch_job(build(args.gap_ms), args)


if __name__ == "__main__":
    main()
