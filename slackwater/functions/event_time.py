"""Arithmetic on event time, which is a ``bigint`` of epoch milliseconds and can be negative."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, try_subtract, when

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel watermarks: before the first watermark arrives, and after the end of input.
NO_WATERMARK = -(2**63)
MAX_TIMESTAMP_MS = 2**63 - 1


def duration_ms(text: str) -> int:
    """Parse a duration like ``3 seconds``, ``6h`` or ``5ms`` to milliseconds, the default unit."""
    duration = pd.Timedelta(f"{text}ms" if text.isdigit() else text)
    millis, remainder = divmod(duration, pd.Timedelta(milliseconds=1))
    if remainder or millis < 0:
        raise ValueError(f"{text!r} is not a whole number of milliseconds")
    return millis


def floor_to(time_ms: Column, step_ms: int) -> Column:
    """Round ``time_ms`` down to a multiple of ``step_ms``, returning null on bigint overflow."""
    return try_subtract(time_ms, pmod(time_ms, lit(step_ms)))


def period_index(time_ms: Column, period_ms: int) -> Column:
    """Return the index of the period containing ``time_ms``; period 0 starts at the epoch."""
    quotient = call_function("div", time_ms, lit(period_ms))
    return quotient - (time_ms % period_ms < 0).cast("int")


def saturating_add(time_ms: Column, delta_ms: Column | int) -> Column:
    """Return ``time_ms + delta_ms``, capped at ``MAX_TIMESTAMP_MS`` to avoid overflow."""
    return when(time_ms > MAX_TIMESTAMP_MS - delta_ms, MAX_TIMESTAMP_MS).otherwise(
        time_ms + delta_ms
    )
