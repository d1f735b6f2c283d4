"""Time buckets aligned to the Unix epoch (UTC), independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, unix_seconds

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(number: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def interval_start(timestamp: str | Column, seconds: int) -> Column:
    """Return the start, in epoch seconds, of the interval of length ``seconds`` that contains ``timestamp``."""
    return floor_to(unix_seconds(timestamp), seconds)


def utc_day(timestamp: str | Column) -> Column:
    """Return the timestamp's UTC epoch day, where 1970-01-01 is day 0."""
    return quotient(interval_start(timestamp, DAY), DAY).cast("int")


def week_start(epoch_day: Column) -> Column:
    """Return the epoch day of the Monday on or before ``epoch_day``. Day 0 is a Thursday."""
    return floor_to(epoch_day + 3, 7) - 3
