"""Extract dates from strings and timestamps under any session time zone or ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timezone,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from daysweep.rules import DAY_PATTERN

_LENIENT_DATE_PATTERN = r"\A[ \t\r\n]*(?!0000)\d\d\d\d-\d\d?-\d\d?(?:[ T]|[ \t\r\n]*\z)"
_SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> Column:
    """Return a date literal, cast from a string to be correct for any year and system time zone."""
    return lit(day.isoformat()).cast("date")


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching `unix_date`."""
    return (day - date(1970, 1, 1)).days


def utc_midnight(day: date, offset_days: int = 0) -> Column:
    """Return a constant timestamp for midnight UTC on `day` plus `offset_days`."""
    return timestamp_seconds(lit((epoch_day(day) + offset_days) * _SECONDS_PER_DAY))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid input."""
    return _parse_date_if_matches(text, rf"\A{DAY_PATTERN}\z")


def parse_lenient_date(text: Column) -> Column:
    """Parse a date leniently, returning null for invalid input.

    Accepts surrounding whitespace, an unpadded month or day, and any suffix after a space or 'T'.
    Partial dates (year or month only) and other formats are rejected as ambiguous.
    """
    return _parse_date_if_matches(text, _LENIENT_DATE_PATTERN)


def local_day(timestamp: Column, zone: str | None) -> Column:
    """Return the timestamp's date in `zone` (default: the session time zone)."""
    epoch_days = floor(
        unix_seconds(_shift_by_zone_offset(timestamp, zone)) / _SECONDS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def is_local_midnight(timestamp: Column, zone: str | None) -> Column:
    """Return whether the timestamp is exactly midnight in `zone` (default: session time zone)."""
    return (
        unix_micros(_shift_by_zone_offset(timestamp, zone))
        % (_SECONDS_PER_DAY * 1_000_000)
        == 0
    )


def _shift_by_zone_offset(timestamp: Column, zone: str | None) -> Column:
    """Add the zone's UTC offset. Read the result as epoch time: a cast adds the session offset."""
    return from_utc_timestamp(timestamp, lit(zone) if zone else current_timezone())


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    # The regex is stricter than Spark's cast and avoids a costly exception per malformed value.
    string_col = text.cast("string")
    return when(string_col.rlike(pattern), string_col.try_cast("date"))
