"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing the timestamp."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its period, such as the UTC hour or day."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC month as a yyyymm integer."""
    day = utc_date(timestamp)
    return year(day) * 100 + month(day)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add the given number of elapsed seconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` rounded down to whole seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
