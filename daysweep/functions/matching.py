"""Build predicates from an Expiry for a date, timestamp or string column.

Consecutive days become a range predicate, so no date list is built or joined. Where the type
allows, the predicate uses the raw column so that Spark can prune partitions and skip row groups.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, datediff, floor, lit, unix_date, when
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from daysweep.errors import InvalidArgument
from daysweep.functions.columns import column, resolve_field
from daysweep.functions.dates import (
    day_literal,
    epoch_day,
    is_local_midnight,
    parse_iso_date,
    local_day,
    parse_lenient_date,
    utc_midnight,
)
from daysweep.rules import Expiry, Match

DATE = DateType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()
INSTANT = TimestampType()


def get_date_column_type(df: DataFrame, name: str) -> DataType:
    """Return a date column's type. Raise InvalidArgument if it is missing or unsupported."""
    data_type = resolve_field(df, name).dataType
    if isinstance(data_type, (StringType, CharType, VarcharType)):
        return TEXT
    if data_type in (DATE, WALL_CLOCK, INSTANT):
        return data_type
    raise InvalidArgument(
        f"column {name!r} is {data_type.simpleString()}, not a date, a timestamp or a string"
    )


def matched_day(df: DataFrame, expiry: Expiry) -> Column:
    """Return each row's date under the match mode, ignoring the range; null if none matches."""
    value = column(expiry.column)
    data_type = get_date_column_type(df, expiry.column)
    is_exact = expiry.match is Match.EXACT
    if data_type == DATE:
        return value
    if data_type == TEXT:
        return parse_iso_date(value) if is_exact else parse_lenient_date(value)
    day = local_day(value, expiry.zone) if data_type == INSTANT else value.cast(DATE)
    return when(_is_midnight(value, data_type, expiry), day) if is_exact else day


def calendar_day(df: DataFrame, expiry: Expiry) -> Column:
    """Return each row's calendar date, even if the expiry uses exact matching."""
    return matched_day(df, replace(expiry, match=Match.DAY))


def is_expired(df: DataFrame, expiry: Expiry) -> Column:
    """Return a predicate that is true for rows to delete and false otherwise; never null."""
    value = column(expiry.column)
    data_type = get_date_column_type(df, expiry.column)
    if expiry.n_days == 0:
        return lit(False)
    predicate = value.isNotNull() & _in_range(value, data_type, expiry)
    if expiry.match is Match.EXACT and data_type in (WALL_CLOCK, INSTANT):
        predicate &= _is_midnight(value, data_type, expiry)
    if expiry.only is not None:
        predicate &= unix_date(matched_day(df, expiry)).isin(
            *map(epoch_day, expiry.days())
        )
    return predicate


def is_retained(df: DataFrame, expiry: Expiry) -> Column:
    """Return a predicate for rows to retain, including those with no date; never null."""
    value = column(expiry.column)
    data_type = get_date_column_type(df, expiry.column)
    if (
        data_type == INSTANT
        and expiry.match is Match.DAY
        and expiry.only is None
        and expiry.n_days
    ):
        # Time zone conversion cannot be pushed down, but a scan can skip rows expired in all zones.
        pushdown_filter = value.isNull() | ~_in_utc_range(value, expiry, margin_days=-1)
        return pushdown_filter & coalesce(
            ~_in_range(value, data_type, expiry), lit(True)
        )
    return ~is_expired(df, expiry)


def month_overlaps_range(month_column: str, expiry: Expiry) -> Column:
    """Return a predicate for months overlapping the range, given a column of month start dates."""
    month = column(month_column)
    return (month >= day_literal(expiry.start.replace(day=1))) & (
        month < day_literal(expiry.end)
    )


def _in_range(value: Column, data_type: DataType, expiry: Expiry) -> Column:
    if data_type == INSTANT:
        # Only timestamps within a day of either boundary need time zone conversion.
        in_outer_range = _in_utc_range(value, expiry, margin_days=1)
        in_inner_range = _in_utc_range(value, expiry, margin_days=-1)
        return in_outer_range & (
            in_inner_range | _day_in_range(local_day(value, expiry.zone), expiry)
        )
    if data_type == TEXT and expiry.match is Match.DAY:
        return _day_in_range(parse_lenient_date(value), expiry)
    # The cast drops any string collation, under which different strings could compare equal.
    cast_value = value.cast(data_type)
    start, end = (
        lit(day.isoformat()).cast(data_type) for day in (expiry.start, expiry.end)
    )
    in_bounds = (cast_value >= start) & (cast_value < end)
    return (
        in_bounds & parse_iso_date(value).isNotNull()
        if data_type == TEXT
        else in_bounds
    )


def _is_midnight(value: Column, data_type: DataType, expiry: Expiry) -> Column:
    if data_type == INSTANT:
        return is_local_midnight(value, expiry.zone)
    return value == value.cast(DATE).cast(WALL_CLOCK)


def _in_utc_range(timestamp: Column, expiry: Expiry, margin_days: int) -> Column:
    """Test the UTC range padded by `margin_days` on each side. All zone offsets are under a day."""
    start = utc_midnight(expiry.start, -margin_days)
    end = utc_midnight(expiry.end, margin_days)
    return (timestamp >= start) & (timestamp < end)


def _day_in_range(day: Column, expiry: Expiry) -> Column:
    """Return a range check that is false for null and evaluates an expensive `day` only once."""
    range_days = (expiry.end - expiry.start).days
    bucket_index = floor(datediff(day, day_literal(expiry.start)) / range_days)
    return bucket_index.eqNullSafe(0)
