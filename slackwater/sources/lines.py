"""Validation of the ``location,temp,time`` text lines that stand-alone loggers upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    get,
    lit,
    size,
    split,
    when,
)

from slackwater.functions.temperature import finite_or_null

HEADER = ["location", "temp", "time"]
PADDING = " \t\r"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, adding ``status`` and, for ``ok`` rows, ``location``, ``temp_f``, ``time_ms``.

    Other statuses identify the first failed check: ``malformed`` (not three fields), ``header``,
    ``bad_location``, ``bad_temp`` or ``bad_time``. Loggers do not quote fields, so every comma is a
    delimiter.
    """
    fields = split("raw_text", ",", len(HEADER) + 1)
    location, temp, time = (
        _get_trimmed_field(fields, index) for index in range(len(HEADER))
    )
    parsed = lines.withColumns(
        {
            "_complete": coalesce(size(fields) == len(HEADER), lit(False)),
            "_header": array(location, temp, time) == lit(HEADER),
            "location": location,
            "temp_f": finite_or_null(_parse_number(temp, DECIMAL_PATTERN, "double")),
            "time_ms": _parse_number(time, INTEGER_PATTERN, "bigint"),
        }
    )
    status = (
        when(~col("_complete"), "malformed")
        .when(col("_header"), "header")
        .when(col("location") == "", "bad_location")
        .when(col("temp_f").isNull(), "bad_temp")
        .when(col("time_ms").isNull(), "bad_time")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(
            when(is_ok, col(name)).alias(name)
            for name in ("location", "temp_f", "time_ms")
        ),
    )


def line_time() -> Column:
    """Extract a line's event time, or null if invalid. Used to order stored lines for replay."""
    fields = split("raw_text", ",", len(HEADER) + 1)
    return _parse_number(
        _get_trimmed_field(fields, HEADER.index("time")), INTEGER_PATTERN, "bigint"
    )


def _get_trimmed_field(fields: Column, index: int) -> Column:
    return btrim(get(fields, index), lit(PADDING))


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern``, otherwise return null.

    A cast alone would also accept exponents, ``NaN`` and type suffixes.
    """
    return when(text.rlike(pattern), text.try_cast(data_type))
