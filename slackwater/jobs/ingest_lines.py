"""Ingest logger text lines into a typed readings table, quarantining invalid lines with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slackwater.jobs.cli import JobParser, launch_job
from slackwater.sources.lines import parse_reading_lines
from slackwater.sources.tables import READING_LINES
from slackwater.streaming.ingest import ingest_job, replay_ingest
from slackwater.streaming.job import StreamJob

READING_COLUMNS = ["location", "temp_f", "time_ms"]


def build() -> StreamJob:
    """Build a job that appends valid lines as readings and quarantines invalid lines unchanged."""
    return ingest_job(READING_LINES, parse_reading_lines, "line_id", READING_COLUMNS)


def reading_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored lines and return each line's validation status and parsed reading.

    Returns:
        One row per ``line_id``, read back from the output table and the quarantine: ``status``,
        plus ``location``, ``temp_f`` and ``time_ms`` when the status is ``ok``.
    """
    return replay_ingest(build(), spark, data_dir).select(
        "line_id", "status", *READING_COLUMNS
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    launch_job(build(), JobParser(__doc__, validates=True).parse(argv))


if __name__ == "__main__":
    main()
