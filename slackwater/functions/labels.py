"""Format windows and their records as text lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat, lit, when

from slackwater.functions.measures import Measure, in_order, members


class LineFormat(NamedTuple):
    """Output line format: prefix, delimiter after the window label, and record separator."""

    prefix: str
    infix: str
    separator: str

    def render(self, windows: DataFrame) -> DataFrame:
        """Render ``record_label_measures`` as a ``line`` per window, ordered by time and arrival."""
        line = concat(
            lit(self.prefix),
            window_label(col("start_ms"), col("end_ms")),
            lit(self.infix),
            array_join(in_order("labels", "label"), self.separator),
        )
        return windows.select("start_ms", "end_ms", "n", line.alias("line"))


# Published output formats for records, marker records, windows and each job's lines.
RECORD_FORMAT = "MyRecord({},{})"
MARKER_FORMAT = "MyRecord({},{},last=true)"
WINDOW_FORMAT = "TimeWindow{start={}, end={}}"
SESSION_LINE = LineFormat("", " : ", ", ")
EARLY_SESSION_LINE = LineFormat("[apply] ", " : ", ", ")
SLIDING_LINE = LineFormat("", " triggered : ", ",")


def record_label(value: Column, time_ms: Column, is_marker: Column) -> Column:
    """Format a record as text, treating a null value as empty and a null marker flag as false."""
    value_text = coalesce(value, lit(""))
    marker_label, plain_label = (
        _fill_template(fmt, value_text, time_ms)
        for fmt in (MARKER_FORMAT, RECORD_FORMAT)
    )
    return when(is_marker, marker_label).otherwise(plain_label)


def window_label(start: Column, end: Column) -> Column:
    """Format a window's bounds as text."""
    return _fill_template(WINDOW_FORMAT, start, end)


def record_label_measures() -> dict[str, Measure]:
    """Return the measure that collects arrival-log record labels for a ``LineFormat``."""
    label = record_label(col("rec_value"), col("ts_ms"), col("is_last"))
    return {"labels": members("ts_ms", "seq", label.alias("label"))}


def _fill_template(template: str, first: Column, second: Column) -> Column:
    """Fill two ``{}`` placeholders using ``concat``, which is several times faster than ``printf``."""
    prefix, infix, suffix = map(lit, template.split("{}"))
    return concat(prefix, first, infix, second, suffix)
