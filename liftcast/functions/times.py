"""Timestamp parsing and UTC date and time helpers, all independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# Group 1 captures the wall-clock time and group 2 the optional UTC offset.
_ISO_8601_PATTERN = (
    r"\A((?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def _extract_timestamp_part(text: Column | str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, _ISO_8601_PATTERN, group), F.lit(""))


def parse_wall_clock(text: Column | str) -> Column:
    """Parse an ISO 8601 string's wall-clock time as UTC, ignoring any offset. Invalid input returns null."""
    return F.concat(_extract_timestamp_part(text, 1), F.lit("Z")).try_cast(
        "timestamp_ltz"
    )


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    offset = _extract_timestamp_part(text, 2).cast("interval hour to minute")
    return parse_wall_clock(text) - F.coalesce(offset, hours_interval(0))


def wall_clock_literal(dt: datetime) -> Column:
    """Return a timestamp literal that interprets the wall-clock time of ``dt`` as UTC, as for planned times."""
    return F.lit(dt.replace(tzinfo=UTC))


def utc_datetime(unix_micros: int | None) -> datetime | None:
    """Convert ``unix_micros`` to a UTC datetime. Collecting a timestamp directly would use the system time zone."""
    return (
        None
        if unix_micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=unix_micros)
    )


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours:d} HOURS")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, where Monday is 0."""
    return F.weekday(utc_date(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY
