"""Temperature expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from slackwater.functions.measures import Measure, count_where, total

# The published Fahrenheit-to-Celsius conversion uses a factor of 0.556 rather than 5/9, so 212 F
# converts to 100.08 C.
FREEZING_F = 32
CELSIUS_PER_FAHRENHEIT = 0.556


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert degrees Fahrenheit to Celsius."""
    return (fahrenheit - FREEZING_F) * CELSIUS_PER_FAHRENHEIT


def temperature_sum_measures() -> dict[str, Measure]:
    """Return the Fahrenheit sum measure used by ``mean_celsius``."""
    return {"sum_temp_f": total("temp_f")}


def finite_temperature_measures() -> dict[str, Measure]:
    """Return measures for the count (``n_temps``) and sum of finite temperatures."""
    temp_f = col("temp_f")
    return {
        "n_temps": count_where(is_finite(temp_f)),
        "sum_temp_f": total(finite_or_null(temp_f)),
    }


def mean_celsius(sum_col: str = "sum_temp_f", count: str = "n") -> Column:
    """Return the Celsius mean from a Fahrenheit sum and a count, or null if the count is zero."""
    return fahrenheit_to_celsius(try_divide(sum_col, count))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite, allowing Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)
