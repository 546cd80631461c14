"""Query the sensor stream as a table and publish the average temperature per room and window."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.temperature import fahrenheit_to_celsius, finite_or_null
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.operators.windows import tumbling
from slackwater.sources.feeds import timed_readings
from slackwater.sources.tables import ROOM_READINGS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.relational import WINDOW, TableQuery, publish_query


def sensor_columns(readings: DataFrame) -> DataFrame:
    """Select the sensor table columns, nulling non-finite temperatures so aggregates skip them."""
    temp_f = finite_or_null(col("temp_f")).alias("tempF")
    return timed_readings(readings).select("location", temp_f, "ts_ms")


def average_by_room(sensors: DataFrame) -> DataFrame:
    """Compute the average temperature in Celsius per room and window."""
    return (
        sensors.groupBy("location", *WINDOW)
        .agg(fahrenheit_to_celsius(avg("tempF")).alias("avg_temp_c"))
        .select(col("window.start").alias("w_start"), "location", "avg_temp_c")
    )


ROOM_AVERAGES = TableQuery(average_by_room, tumbling(ROOM_WINDOW_MS))


def build(query: TableQuery = ROOM_AVERAGES, delay_ms: int = 0) -> StreamJob:
    """Build a job that runs ``query`` on a table of ``location``, ``tempF`` and ``rowtime``."""
    build_writer = partial(
        publish_query, to_feed=sensor_columns, query=query, delay_ms=delay_ms
    )
    return StreamJob(
        ROOM_READINGS, build_writer, order="time_ms", ignores=["seq", "gateway_id"]
    )


def room_avg_table_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored readings in event-time order and return the job's output.

    Returns:
        One row per window start ``w_start`` and ``location``, with ``avg_temp_c`` (null if every
        temperature was invalid).
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_duration("window", ROOM_WINDOW_MS, "the size of a window")
    parser.add_duration("delay", 0, "how long to wait for stragglers")
    args = parser.parse(argv)
    launch_job(
        build(TableQuery(average_by_room, tumbling(args.window_ms)), args.delay_ms),
        args,
    )


if __name__ == "__main__":
    main()
