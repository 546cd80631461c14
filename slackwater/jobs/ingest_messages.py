"""Ingest JSON records and watermarks into an arrival log, quarantining invalid messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slackwater.jobs.cli import JobParser, launch_job
from slackwater.sources.messages import parse_feed_messages
from slackwater.sources.tables import FEED_MESSAGES
from slackwater.streaming.ingest import ingest_job, replay_ingest
from slackwater.streaming.job import StreamJob

ELEMENT_COLUMNS = ["kind", "rec_key", "rec_value", "ts_ms", "is_last"]


def build() -> StreamJob:
    """Build a job that writes an arrival log for the downstream feed jobs to read."""
    return ingest_job(FEED_MESSAGES, parse_feed_messages, "seq", ELEMENT_COLUMNS)


def feed_messages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored messages and return each message's validation status and parsed fields.

    Returns:
        One row per ``seq``, read back from the log and the quarantine: ``status``, plus the
        arrival log columns when the status is ``ok``.
    """
    return replay_ingest(build(), spark, data_dir).select(
        "seq", "status", *ELEMENT_COLUMNS
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    launch_job(build(), JobParser(__doc__, validates=True).parse(argv))


if __name__ == "__main__":
    main()
