"""Register the reading stream as the sensorData view and emit the results of a Spark SQL query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slackwater.defaults import NUM_MICRO_BATCHES
from slackwater.jobs import room_avg_table
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.streaming.job import StreamJob
from slackwater.streaming.relational import sql_query

VIEW = "sensorData"

AVERAGE_BY_ROOM = """
SELECT window.start AS w_start, location, (avg(tempF) - 32) * 0.556 AS avg_temp_c
FROM sensorData
GROUP BY location, window(rowtime, '3 seconds')
"""


def build(sql: str = AVERAGE_BY_ROOM, delay_ms: int = 0) -> StreamJob:
    """Build a job that runs ``sql`` over ``sensorData(location, tempF, rowtime)``."""
    return room_avg_table.build(sql_query(VIEW, sql), delay_ms)


def room_avg_sql_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored readings and compute each room's 3-second Celsius average with Spark SQL.

    Returns:
        The same rows as ``room_avg_table_job``.
    """
    return build().replay(spark, data_dir, deliveries=deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument(
        "--sql",
        default=AVERAGE_BY_ROOM,
        help="a query over sensorData(location, tempF, rowtime)",
    )
    parser.add_duration("delay", 0, "how long to wait for stragglers")
    args = parser.parse(argv)
    launch_job(build(args.sql, args.delay_ms), args)


if __name__ == "__main__":
    main()
