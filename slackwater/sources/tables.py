"""The raw tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A raw Parquet table, stored as the file or folder ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


ROOM_READINGS = Table(
    "room_readings",
    "seq bigint, gateway_id bigint, location string, temp_f double, time_ms bigint",
)
GATEWAY_WATERMARKS = Table(
    "gateway_watermarks", "seq bigint, gateway_id bigint, watermark_ms bigint"
)
# The union of both tables. Columns missing from a row's source table are null.
READINGS_AND_WATERMARKS = Table(
    "{room_readings,gateway_watermarks}", f"{ROOM_READINGS.schema}, watermark_ms bigint"
)
ARRIVAL_LOG = Table(
    "arrival_log",
    "seq bigint, kind string, rec_key bigint, rec_value string, ts_ms bigint, is_last boolean",
)
READING_LINES = Table(
    "reading_lines", "line_id bigint, file_name string, raw_text string"
)
FEED_MESSAGES = Table("feed_messages", "seq bigint, raw_text string")
# Declaring ``ts`` as ``timestamp`` reads its wall-clock value as UTC in any session time zone.
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
)
