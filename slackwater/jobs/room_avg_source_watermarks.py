"""Emit each room's average once the minimum watermark across gateways has passed the window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from slackwater.defaults import NUM_MICRO_BATCHES, ROOM_WINDOW_MS
from slackwater.functions.temperature import fahrenheit_to_celsius, is_finite
from slackwater.jobs.cli import JobParser, launch_job
from slackwater.jobs.room_avg_sql import VIEW
from slackwater.operators.producers import MinProducerWatermark
from slackwater.operators.windows import tumbling
from slackwater.sources.tables import GATEWAY_WATERMARKS, READINGS_AND_WATERMARKS
from slackwater.streaming.job import StreamJob
from slackwater.streaming.relational import WINDOW, QueryOnClose, TableQuery, sql_query
from slackwater.streaming.run import JobRun
from slackwater.streaming.triggered import TriggeredStream

CLOSED_ROOM_AVERAGES = """
SELECT window.start AS w_start, location, count(*) AS n,
       (avg(tempF) - 32) * 0.556 AS avg_temp_c, max(watermark_ms) AS watermark_ms
FROM sensorData
GROUP BY location, window(rowtime, '3 seconds')
"""


def closed_room_averages(sensors: DataFrame) -> DataFrame:
    """Compute ``CLOSED_ROOM_AVERAGES`` with the DataFrame API."""
    measures = {
        "n": count("*"),
        "avg_temp_c": fahrenheit_to_celsius(avg("tempF")),
        "watermark_ms": F.max("watermark_ms"),
    }
    return (
        sensors.groupBy("location", *WINDOW)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(col("window.start").alias("w_start"), "location", *measures)
    )


CLOSED_ROOM_AVERAGES_QUERY = TableQuery(closed_room_averages, tumbling(ROOM_WINDOW_MS))


def build(
    num_gateways: int, query: TableQuery = CLOSED_ROOM_AVERAGES_QUERY
) -> StreamJob:
    """Build a job that runs ``query`` over ``location``, ``tempF`` and ``rowtime``.

    Reading files and watermark files arrive in the same directory in ``seq`` order. No window
    closes until all ``num_gateways`` gateways have emitted a watermark.
    """

    def build_writer(run: JobRun) -> DataStreamWriter:
        stream = TriggeredStream(
            run, QueryOnClose(query), MinProducerWatermark("gateway_id", num_gateways)
        )
        return stream.writer(_as_arrival_log(run.stream()))

    return StreamJob(READINGS_AND_WATERMARKS, build_writer)


def room_avg_source_watermarks_job(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Replay the stored tables through the job, restarting after each micro-batch.

    Returns:
        One row per window ``w_start`` and ``location``: accepted reading count ``n``,
        ``avg_temp_c`` and the ``watermark_ms`` that closed the window (null at the end of input).
    """
    num_gateways = (
        GATEWAY_WATERMARKS.read(spark, data_dir).select("gateway_id").distinct().count()
    )
    return build(num_gateways).replay(
        spark, data_dir, deliveries=deliveries, restart=True
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = JobParser(__doc__)
    parser.add_argument(
        "--gateways", type=int, required=True, help="how many gateways to wait for"
    )
    parser.add_argument(
        "--sql",
        default=CLOSED_ROOM_AVERAGES,
        help="a query by window over sensorData(location, tempF, rowtime, watermark_ms)",
    )
    args = parser.parse(argv)
    launch_job(build(args.gateways, sql_query(VIEW, args.sql)), args)


def _as_arrival_log(df: DataFrame) -> DataFrame:
    is_valid = is_finite(col("temp_f"))
    kind = when(isnotnull("watermark_ms"), "watermark").when(is_valid, "record")
    return df.select(
        "seq",
        kind.alias("kind"),
        "gateway_id",
        "location",
        col("temp_f").alias("tempF"),
        coalesce("watermark_ms", "time_ms").alias("ts_ms"),
    )


if __name__ == "__main__":
    main()
