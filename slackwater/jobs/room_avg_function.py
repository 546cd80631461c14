"""Emit each room's average temperature as a reading timestamped with the window end."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.temperature import fahrenheit_to_celsius, finite_or_null
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.windows import tumbling
from slackwater.sources.feeds import timed_readings
from slackwater.sources.tables import ROOM_READINGS
from slackwater.streaming.builtin import aggregate_on_close, with_closing_time
from slackwater.streaming.job import StreamJob
from slackwater.streaming.run import JobRun


def mean_in_celsius(temps_f: Column) -> Column:
    """Return a window's mean temperature in Celsius."""
    return fahrenheit_to_celsius(try_divide(F.sum(temps_f), count(temps_f)))


def build(
    agg_func: Callable[[Column], Column] = mean_in_celsius,
    window_ms: int = ROOM_WINDOW_MS,
    delay_ms: int = 0,
) -> StreamJob:
    """Build a job that emits one aggregated reading per room and window.

    Args:
        agg_func: Aggregates a window's Fahrenheit values (null where non-finite) into ``temp_c``.
            As a column expression, it is evaluated incrementally without buffering readings.
        window_ms: The tumbling window size.
        delay_ms: The watermark delay, i.e. how long a window waits for late records.
    """
    windows = tumbling(window_ms)

    def build_writer(run: JobRun) -> DataStreamWriter:
        readings = with_closing_time(
            run.until_end(timed_readings(run.stream())), windows, delay_ms
        )
        temp_c = agg_func(finite_or_null(col("temp_f"))).alias("temp_c")
        closed_windows = aggregate_on_close(readings, ["location"], temp_c)
        return run.publish(
            closed_windows.select("location", "temp_c", windows.end().alias("time_ms"))
        )

    return StreamJob(
        ROOM_READINGS, build_writer, order="time_ms", ignores=["seq", "gateway_id"]
    )


def room_avg_function_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored readings through the job in event-time order.

    Returns:
        One row per ``location`` and window: ``temp_c`` (null if there are no finite values) and
        the window end as ``time_ms``.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_duration("window", ROOM_WINDOW_MS, "the size of a window")
    parser.add_duration("delay", 0, "how long to wait for stragglers")
    args = parser.parse(argv)
    launch_job(build(window_ms=args.window_ms, delay_ms=args.delay_ms), args)


if __name__ == "__main__":
    main()
