"""Split a table into the rows that a purge retains and the rows that it deletes.

Each side is a single filter over the scan, regardless of the number of days in the range, and
supports streaming DataFrames. Columns, column order and duplicate rows are preserved.
"""

from datetime import date

from pyspark.sql import DataFrame

from daysweep.functions.matching import is_expired, is_retained
from daysweep.rules import DEFAULT_COLUMN, Expiry, Match


def surviving_rows(rows: DataFrame, expiry: Expiry) -> DataFrame:
    """Return the rows that the purge would retain."""
    return rows.filter(is_retained(rows, expiry))


def deleted_rows(rows: DataFrame, expiry: Expiry) -> DataFrame:
    """Return the rows that the purge would delete, the complement of `surviving_rows`."""
    return rows.filter(is_expired(rows, expiry))


def on_day(
    day: date | str,
    column: str = DEFAULT_COLUMN,
    match: Match = Match.EXACT,
    zone: str | None = None,
) -> Expiry:
    """Build an `Expiry` that covers a single day."""
    return Expiry(column=column, match=match, zone=zone).on_days([day])


def delete_day(
    rows: DataFrame,
    day: date | str,
    column: str = DEFAULT_COLUMN,
    match: Match = Match.EXACT,
    zone: str | None = None,
) -> DataFrame:
    """Filter out the rows that match `day`."""
    return surviving_rows(rows, on_day(day, column, match, zone))
