"""Pending purges, purge results and pre-commit guards."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daysweep.errors import PurgeStopped
from daysweep.rules import Expiry
from daysweep.sources.datasets import create_small_df


@dataclass(frozen=True)
class PendingPurge:
    """A purge that has been prepared and validated but not yet committed.

    `rows` reads the `files` about to be removed from the table, including both expired and
    retained rows.
    """

    table: str
    expiry: Expiry
    rows: DataFrame
    n_deleted: int
    files: frozenset[str]


Guard = Callable[[PendingPurge], None]
"""A hook called just before each commit. Raising an exception aborts the commit."""


@dataclass(frozen=True)
class PurgeResult:
    """The validated result of a purge. `deleted_by_day` omits days with no deleted rows."""

    table: str
    expiry: Expiry
    deleted_by_day: Mapping[date, int]

    @property
    def n_deleted(self) -> int:
        """The total number of deleted rows."""
        return sum(self.deleted_by_day.values())

    def per_day(self, spark: SparkSession) -> DataFrame:
        """Return `deleted_by_day` as a DataFrame with columns `day` and `n_deleted`."""
        return create_small_df(
            spark, list(self.deleted_by_day.items()), "day date, n_deleted bigint"
        )


def no_guard(pending: PendingPurge) -> None:
    """Allow every commit (no-op guard)."""


@dataclass(frozen=True)
class StopDay:
    """A guard that depends only on a step's date range, so it can run before any row is copied."""

    day: date

    def __call__(self, pending: PendingPurge) -> None:
        if self.stops(pending.expiry):
            raise PurgeStopped(f"stopped for {pending.table} at {pending.expiry.start}")

    def stops(self, step: Expiry) -> bool:
        """Return whether the step reaches or passes the stop day."""
        return step.end > self.day


def stop_at(day: date) -> StopDay:
    """Return a guard that allows steps before `day` and aborts the first step that reaches it."""
    return StopDay(day)


@dataclass(frozen=True)
class Deadline:
    """A time limit guard that is also checked before each step to avoid wasted work."""

    moment: float

    def __call__(self, pending: PendingPurge) -> None:
        self.check(pending.table, pending.expiry)

    def check(self, table: str, step: Expiry) -> None:
        """Raise PurgeStopped if the deadline has passed."""
        if time.monotonic() >= self.moment:
            raise PurgeStopped(f"out of time for {table} at {step.start}")


def time_limit(seconds: float) -> Deadline:
    """Return a maintenance window guard: no step starts or commits after `seconds` have elapsed."""
    return Deadline(time.monotonic() + seconds)
