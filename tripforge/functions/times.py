"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.timestamp_seconds(period_index(timestamp, HOUR) * HOUR)


def midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hour_index_range(start_date: date, end_date: date) -> range:
    """Return the ``period_index`` of every hour from ``start_date`` to ``end_date``, inclusive."""
    epoch = date(1970, 1, 1)
    return range((start_date - epoch).days * 24, ((end_date - epoch).days + 1) * 24)
