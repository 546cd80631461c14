"""Emit tumbling or sliding windows early on a marker, and re-emit only if they have new records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, FEED_SLIDE_MS, FEED_WINDOW_MS
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.triggers import Trigger
from slackwater.operators.watermarks import SourceWatermarkPolicy
from slackwater.operators.windows import FixedWindows, sliding
from slackwater.sources.tables import ARRIVAL_LOG
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream, columns

FEED_WINDOWS = sliding(FEED_WINDOW_MS, FEED_SLIDE_MS)


def build(
    keys: Sequence[str] = (),
    windows: FixedWindows = FEED_WINDOWS,
    marker: str = "is_last",
) -> StreamJob:
    """Build a job that appends one row per emission and keeps state only for open windows.

    ``marker`` is a SQL predicate that identifies the records that trigger an early result.
    """
    format_output = columns(*keys, "start_ms", "n", "n_new", "reason", "watermark_ms")

    def build_writer(run: JobRun) -> DataStreamWriter:
        operator = TriggeredWindows(windows, keys, trigger=Trigger(marker=expr(marker)))
        return TriggeredStream(
            run, operator, SourceWatermarkPolicy(), format_output
        ).writer(run.stream())

    return StreamJob(ARRIVAL_LOG, build_writer)


def early_fixed_windows_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored arrival log through the job, restarting after each micro-batch.

    Returns:
        One row per emission: window ``start_ms``, record count ``n``, newly emitted record count
        ``n_new``, trigger ``reason`` and triggering ``watermark_ms`` (null at the end of input).
    """
    return build().replay(spark, data_dir, deliveries=deliveries, restart=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument("--keys", nargs="*", default=[], help="the key columns, if any")
    parser.add_duration("window", FEED_WINDOW_MS, "the size of a window")
    parser.add_duration(
        "slide", FEED_SLIDE_MS, "the step between windows; their size to tumble"
    )
    parser.add_argument(
        "--marker", default="is_last", help="SQL condition that marks a record"
    )
    args = parser.parse(argv)
    launch_job(
        build(args.keys, sliding(args.window_ms, args.slide_ms), args.marker), args
    )


if __name__ == "__main__":
    main()
