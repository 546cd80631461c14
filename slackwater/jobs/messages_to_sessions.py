"""Compute early session results from raw JSON in a single stream, quarantining invalid messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, KEY_GAP_MS
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.jobs.keyed_early_session import EMISSION_COLUMNS
from slackwater.operators.triggered_sessions import TriggeredSessions
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.sources.messages import parse_feed_messages
from slackwater.sources.tables import FEED_MESSAGES
from slackwater.streaming.ingest import set_aside
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns


def build(gap_ms: int = KEY_GAP_MS) -> StreamJob:
    """Build a keyed early-session job that reads messages directly, with no intermediate log."""

    def build_writer(run: JobRun) -> DataStreamWriter:
        sessions = TriggeredSessions(
            gap_ms, ["rec_key"], trigger=Trigger(marker=col("is_last"))
        )
        stream = TriggeredStream(
            run,
            sessions,
            SourceWatermarkPolicy(),
            columns("rec_key", *EMISSION_COLUMNS),
        )
        return stream.writer(
            parse_feed_messages(run.stream()), admit=partial(set_aside, run)
        )

    return StreamJob(FEED_MESSAGES, build_writer)


def messages_to_early_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored messages through the job in arrival order.

    Returns:
        One row per emission, with the same schema as ``keyed_early_session_job``.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__, validates=True)
    parser.add_duration("gap", KEY_GAP_MS, "the pause that ends a session")
    args = parser.parse(argv)
    launch_job(build(args.gap_ms), args)


if __name__ == "__main__":
    main()
