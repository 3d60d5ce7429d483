"""Time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EASTERN = "America/New_York"


def utc(text: str) -> datetime:
    """Parse a date or timestamp, such as ``2025-11-03 14:00``, into a UTC datetime. No offset means UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def day_number(date: str) -> int:
    """Return days since the epoch. A faulty clock can report year 0 or 10000, which Python's ``datetime`` rejects."""
    return int(np.datetime64(date, "D").astype(int))


def date_name(day: int) -> str:
    """Convert days since the epoch to a date string in Spark's format."""
    year, month, day_of_month = str(np.datetime64(day, "D")).rsplit("-", 2)
    return f"{int(year):{'04' if 0 <= int(year) <= 9999 else '+05'}}-{month}-{day_of_month}"


def min_timestamp() -> Column:
    """Return a sentinel timestamp earlier than any real one, for validity periods with no lower bound."""
    return F.expr("TIMESTAMP '0001-01-01 00:00:00Z'")


def round_down(value: Column, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return value - F.pmod(value, F.lit(step))


def floor_time(timestamp: Column | str, step: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return F.timestamp_micros(round_down(F.unix_micros(timestamp), step))


def shift_time(timestamp: Column | str, duration: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        (round_down(F.unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the fractional hours since UTC midnight."""
    return F.pmod(F.unix_micros(timestamp), F.lit(DAY)) / HOUR


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(utc_date(timestamp)) >= 5


def hours_from(start: datetime, count: int) -> Column:
    """Return an array of ``count`` hourly timestamps beginning at ``start``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda n: shift_time(F.lit(start), n * HOUR),
    )


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert ``timestamp`` to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def in_period(column: str, start: datetime, end: datetime) -> Column:
    """Check whether ``column`` is in ``[start, end)``. The predicate is pushed down to Parquet scans."""
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))
