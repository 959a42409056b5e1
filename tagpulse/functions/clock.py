"""UTC timestamp arithmetic on epoch seconds, so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR
MICROS_PER_SECOND = 1_000_000


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, period_seconds))


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``time``."""
    return floor(unix_seconds(time) / period_seconds)


def hour_of_day(time: Column | str) -> Column:
    return pmod(period_number(time, HOUR), HOURS_PER_DAY).cast("int")


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds, rounded down. Exact even for intervals that exceed double precision."""
    return unix_millis(timestamp_micros(micros_between(start, end)))


def format_time(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(time), epoch_ntz).cast("string")


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for invalid input."""
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))
