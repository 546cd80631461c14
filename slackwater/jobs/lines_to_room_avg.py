"""Compute room averages from raw logger lines in a single stream, quarantining invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.temperature import mean_celsius, temperature_sum_measures
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.triggered_windows import TriggeredWindows
from slackwater.operators.watermarks import EndOfInputPolicy, MicroBatchDelayPolicy
from slackwater.operators.windows import tumbling
from slackwater.sources.feeds import timed_readings
from slackwater.sources.lines import line_time, parse_reading_lines
from slackwater.sources.tables import READING_LINES
from slackwater.streaming.ingest import set_aside
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream


def build(window_ms: int = ROOM_WINDOW_MS, delay_ms: int | None = None) -> StreamJob:
    """Build a job that appends one row per room and closed window.

    Logger uploads can be arbitrarily late, so by default windows close at the end of input. With
    ``delay_ms``, they close once the maximum valid event time is that far past the window end.
    """
    watermark_policy = (
        EndOfInputPolicy() if delay_ms is None else MicroBatchDelayPolicy(delay_ms)
    )

    def format_output(closed_windows: DataFrame) -> DataFrame:
        return closed_windows.select(
            "location", "start_ms", "n", mean_celsius().alias("avg_temp_c")
        )

    def build_writer(run: JobRun) -> DataStreamWriter:
        def validate_batch(lines: DataFrame, batch_id: int) -> DataFrame:
            return timed_readings(set_aside(run, lines, batch_id))

        windows = TriggeredWindows(
            tumbling(window_ms), ["location"], temperature_sum_measures()
        )
        stream = TriggeredStream(run, windows, watermark_policy, format_output)
        return stream.writer(parse_reading_lines(run.stream()), admit=validate_batch)

    return StreamJob(READING_LINES, build_writer, order=line_time)


def raw_lines_to_room_avg(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored lines through the job in event-time order, restarting halfway.

    Returns:
        One row per ``location`` and window ``start_ms``, with the valid line count ``n`` and
        ``avg_temp_c``.
    """
    return build(delay_ms=0).replay(
        spark, data_dir, deliveries=deliveries, restart=True
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__, validates=True)
    parser.add_duration("window", ROOM_WINDOW_MS, "the size of a window")
    parser.add_duration(
        "delay", None, "how long to wait for stragglers (default: until the end)"
    )
    args = parser.parse(argv)
    launch_job(build(args.window_ms, args.delay_ms), args)


if __name__ == "__main__":
    main()
