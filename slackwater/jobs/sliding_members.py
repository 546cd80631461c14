"""List the records in each sliding window of an out-of-order stream with source watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, FEED_SLIDE_MS, FEED_WINDOW_MS
from slackwater.functions.labels import SLIDING_LINE, record_label_measures
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.windows import sliding
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def build(size_ms: int = FEED_WINDOW_MS, slide_ms: int = FEED_SLIDE_MS) -> StreamJob:
    """Build a job that emits each window once, when a source watermark closes it.

    Lateness is evaluated per window: a record behind the watermark is still added to any of its
    windows that remain open.
    """

    def build_writer(run: JobRun) -> DataStreamWriter:
        windows = TriggeredWindows(
            sliding(size_ms, slide_ms), measures=record_label_measures()
        )
        return TriggeredStream(
            run, windows, SourceWatermarkPolicy(), SLIDING_LINE.render
        ).writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def sliding_members_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored log in arrival order and return the job's output.

    Returns:
        One row per non-empty window: ``start_ms``, ``end_ms``, record count ``n`` and formatted
        ``line``.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_duration("size", FEED_WINDOW_MS, "the size of a window")
    parser.add_duration("slide", FEED_SLIDE_MS, "the step between windows")
    args = parser.parse(argv)
    launch_job(build(args.size_ms, args.slide_ms), args)


if __name__ == "__main__":
    main()
