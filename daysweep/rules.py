"""Expiry rules, retention policies and default purge arguments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from daysweep.errors import InvalidArgument

# Purge defaults: start date (inclusive), end date (exclusive), table and date column.
DEFAULT_START = date(2016, 7, 11)
DEFAULT_END = date(2017, 5, 1)
DEFAULT_TABLE = "user_album_play_day"
DEFAULT_COLUMN = "date_time"

# These character classes are ASCII-only in Spark; Python needs re.ASCII. Year 0000 is invalid.
DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TABLE_PATTERN = r"\w+"


def parse_day(value: date | str) -> date:
    """Return a date from a `date` or a strict YYYY-MM-DD string, rejecting any other input."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    invalid_date_error = InvalidArgument(
        f"{value!r} is not a real date written YYYY-MM-DD"
    )
    if not isinstance(value, str) or not re.fullmatch(DAY_PATTERN, value, re.ASCII):
        raise invalid_date_error
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise invalid_date_error from error


def check_table_name(name: str) -> str:
    """Validate that a table name is safe to interpolate into SQL and log lines, and return it."""
    if not isinstance(name, str) or not re.fullmatch(TABLE_PATTERN, name, re.ASCII):
        raise InvalidArgument(
            f"{name!r} is not a table name of letters, digits and underscores"
        )
    return name


class Match(StrEnum):
    """How a column value is matched to a day. Both modes are equivalent for date columns."""

    EXACT = "exact"
    """Match values equal to the day: a midnight timestamp or a YYYY-MM-DD string."""

    DAY = "day"
    """Match any timestamp within the day, or any string that leniently parses to it."""


@dataclass(frozen=True)
class Expiry:
    """A rule that expires rows whose `column` matches a day in [start, end).

    Days may be dates or YYYY-MM-DD strings. The range is empty if `start` is on or after `end`.
    Rows without a date never expire. `zone` is the IANA time zone that sets day boundaries for
    timezone-aware timestamps and defaults to the session time zone. Other column types ignore it.
    If `only` is set, expiry is restricted to those days within the range.
    """

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    column: str = DEFAULT_COLUMN
    match: Match = Match.EXACT
    zone: str | None = None
    only: frozenset[date] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_day(self.start))
        object.__setattr__(self, "end", parse_day(self.end))
        object.__setattr__(self, "match", _parse_match(self.match))
        if self.zone is not None:
            _check_time_zone(self.zone)
        if self.only is not None:
            days_in_range = (
                day for day in map(parse_day, self.only) if self.start <= day < self.end
            )
            object.__setattr__(self, "only", frozenset(days_in_range))

    @property
    def n_days(self) -> int:
        """The number of days that expire."""
        return (
            max(0, (self.end - self.start).days)
            if self.only is None
            else len(self.only)
        )

    def days(self) -> Iterator[date]:
        """Iterate over the expired days in ascending order."""
        if self.only is not None:
            return iter(sorted(self.only))
        return (self.start + timedelta(days=offset) for offset in range(self.n_days))

    def starting(self, start: date | str) -> Expiry:
        """Return a copy of this rule with a new start date."""
        return replace(self, start=start)

    def until(self, end: date | str) -> Expiry:
        """Return a copy of this rule with a new exclusive end date."""
        return replace(self, end=end)

    def on_days(self, days: Iterable[date | str]) -> Expiry:
        """Return a copy of this rule for only the given days, which need not be contiguous."""
        selected_days = frozenset(map(parse_day, days))
        if not selected_days:
            return self.until(self.start)
        if date.max in selected_days:
            raise InvalidArgument(
                f"{date.max} cannot expire, because no day follows it"
            )
        start = min(selected_days)
        end = max(selected_days) + timedelta(days=1)
        is_contiguous = len(selected_days) == (end - start).days
        return replace(
            self, start=start, end=end, only=None if is_contiguous else selected_days
        )

    def covers(self, other: Expiry) -> bool:
        """Return whether every row that expires under `other` also expires under this rule."""
        if (self.column, self.match, self.zone) != (
            other.column,
            other.match,
            other.zone,
        ):
            return False
        if self.only is not None:
            return self.only.issuperset(other.days())
        return other.n_days == 0 or (
            self.start <= other.start and other.end <= self.end
        )

    def as_plain(self) -> dict:
        """Return this rule's constructor arguments as a JSON-serializable dict."""
        bounds = {"start": str(self.start), "end": str(self.end)}
        only = None if self.only is None else sorted(map(str, self.only))
        return {**asdict(self), **bounds, "only": only}

    def steps(self, step_days: int | None = None) -> Iterator[Expiry]:
        """Split the range into ascending steps of at most `step_days`, yielding at least one."""
        if step_days is not None and step_days < 1:
            raise InvalidArgument(
                f"a step must cover at least one day, not {step_days}"
            )
        remaining = self
        while (
            step_days is not None and (remaining.end - remaining.start).days > step_days
        ):
            step_end = remaining.start + timedelta(days=step_days)
            yield remaining.until(step_end)
            remaining = remaining.starting(step_end)
        yield remaining


@dataclass(frozen=True)
class Policy:
    """Default run arguments and the allowlist of tables that queued requests may purge.

    A run can override only the start date and table. `expiry` supplies the end date, date
    column, match mode and default start date.
    """

    tables: tuple[str, ...]
    expiry: Expiry
    default_table: str = DEFAULT_TABLE

    def __post_init__(self) -> None:
        for name in (*self.tables, self.default_table):
            check_table_name(name)


def _parse_match(value: Match | str) -> Match:
    try:
        return Match(value)
    except ValueError as error:
        raise InvalidArgument(
            f"match must be 'exact' or 'day', not {value!r}"
        ) from error


def _check_time_zone(zone: str) -> None:
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise InvalidArgument(f"{zone!r} is not a known time zone") from error


# The audio service's time zone for day boundaries and its listening history retention policy.
SERVICE_TIME_ZONE = "Europe/Berlin"
STANDARD_POLICY = Policy(
    tables=(DEFAULT_TABLE, "play_event", "album_search_day", "album_purchase"),
    expiry=Expiry(zone=SERVICE_TIME_ZONE),
)
