"""Purge a single catalog table: the core job and the entry points that select its date range."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import replace
from datetime import date
from functools import partial
from typing import TypedDict, Unpack

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from daysweep.errors import InvalidArgument, TableChanged
from daysweep.functions.dates import day_literal
from daysweep.functions.matching import calendar_day, get_date_column_type
from daysweep.jobs.attempt import PurgeAttempt
from daysweep.jobs.change import Deadline, Guard, PurgeResult, no_guard
from daysweep.jobs.handover import ExpiredRowSink, has_handoff_marker
from daysweep.jobs.live_log import ProgressLogWriter
from daysweep.jobs.partitioned import (
    check_scope,
    make_daily_partition_deleter,
    is_partitioned_by_date,
    purge_partitions,
)
from daysweep.jobs.run import Run
from daysweep.jobs.unpartitioned import rewrite_table
from daysweep.operators.counts import build_daily_ledger, count_expired_per_day
from daysweep.operators.logs import get_finish_lines, find_resume_days
from daysweep.operators.rows import deleted_rows
from daysweep.rules import (
    DEFAULT_COLUMN,
    STANDARD_POLICY,
    Expiry,
    Match,
    Policy,
    parse_day,
)
from daysweep.session import check_no_ignored_files
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.log import new_log_id

logger = logging.getLogger(__name__)

# Spark, Hadoop and Java report a missing file differently, depending on which layer detects it.
_MISSING_FILE_ERROR_MARKERS = (
    "FILE_NOT_EXIST",
    "FileNotFoundException",
    "NoSuchFileException",
)


class PurgeOptions(TypedDict, total=False):
    """Keyword arguments that other jobs forward to `purge_table`."""

    step_days: int | None
    scope: Column | None
    guard: Guard
    keeper: ExpiredRowSink | None
    log_ahead: bool


def purge(
    run: Run,
    start: date | str | None = None,
    table: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> PurgeResult:
    """Run the standard purge. A missing or empty `start` or `table` uses the policy default."""
    expiry = policy.expiry.starting(start) if start else policy.expiry
    return purge_table(run, table or policy.default_table, expiry)


def purge_table(
    run: Run,
    table: str,
    expiry: Expiry,
    *,
    step_days: int | None = None,
    scope: Column | None = None,
    guard: Guard = no_guard,
    keeper: ExpiredRowSink | None = None,
    log_ahead: bool = False,
) -> PurgeResult:
    """Delete expired rows from a catalog table, then log their days as finished.

    A failed or stopped purge never loses retained rows or logs an incomplete day as finished.
    Rerunning completes the purge and also deletes late-arriving rows.

    `step_days` commits and logs the range in ascending steps, so progress survives an interruption.
    This suits date-partitioned tables; other tables are rewritten once per step.
    `scope` is a partition predicate that limits where to look for expired rows. Other partitions
    are pruned, and the log assumes they contain none. A table partitioned by the date column needs
    no scope, and rejects one that excludes an expired partition.
    `guard` is called just before each commit and aborts it by raising.
    `keeper`, a sink from `archiving` or `rolling_up`, receives each expired row exactly once before
    the guard is called.
    `log_ahead` writes each step's start lines before deleting its rows, so the log shows where a
    killed run stopped. For a date-partitioned table, `step_days` then defaults to 1.
    """
    catalog_table = get_purgeable_table(run, table, expiry, scope)
    name = catalog_table.name
    date_partitioned = is_partitioned_by_date(catalog_table, expiry)
    if log_ahead and date_partitioned and step_days is None:
        step_days = 1
    delete = partial(delete_expired, run, name, scope=scope, guard=guard, keeper=keeper)
    if (
        step_days == 1
        and date_partitioned
        and not (keeper or has_handoff_marker(catalog_table))
    ):
        delete = make_daily_partition_deleter(run, catalog_table, expiry, guard, delete)
    progress_log = ProgressLogWriter(run, name, expiry) if log_ahead else None
    log_id = new_log_id()

    deleted_by_day: dict[date, int] = {}
    for step in expiry.steps(step_days):
        _check_deadline(guard, name, step)
        if progress_log:
            progress_log.start(step)
        deleted_by_day |= delete(step)
        if progress_log:
            progress_log.finish(step)
        else:
            run.log_days(name, expiry, step, log_id)
        logger.info(
            "%s: %d rows deleted up to %s", name, sum(deleted_by_day.values()), step.end
        )
    return PurgeResult(name, expiry, deleted_by_day)


def purge_with_ledger(run: Run, table: str, expiry: Expiry) -> DataFrame:
    """Purge a table and return one row per day in the range: `day`, `n_deleted`, `rows_after`."""
    result = purge_table(run, table, expiry)
    rows_before = run.read(table).count() + result.n_deleted
    return build_daily_ledger(result.per_day(run.spark), expiry, rows_before)


def resume_purge(
    run: Run, table: str, expiry: Expiry, **options: Unpack[PurgeOptions]
) -> PurgeResult:
    """Resume a purge from where the log shows that earlier runs stopped.

    The resume point is the first unlogged day after the earliest logged one, even if later days
    are also logged. If nothing is logged, the purge starts at `expiry.start`.
    """
    name = get_purgeable_table(run, table, expiry).name
    first_gap = least("resume_day", day_literal(date.max))
    resume_row = find_resume_days(run.log(), expiry, name).select(first_gap).first()
    return purge_table(
        run, name, expiry.starting(resume_row[0]) if resume_row else expiry, **options
    )


def repair_finished_days(
    run: Run, table: str, expiry: Expiry, **options: Unpack[PurgeOptions]
) -> PurgeResult:
    """Re-purge days that are logged as finished but still contain expired rows.

    The table is rewritten once, even if the days are not contiguous. Unlogged days are skipped, as
    are days on or after `expiry.end`, regardless of the log.
    """
    catalog_table = get_purgeable_table(run, table, expiry)
    finished_days_df = (
        get_finish_lines(run.log(), expiry.column, catalog_table.name)
        .select("day")
        .distinct()
    )
    expired_counts_df = count_expired_per_day(
        catalog_table.read(), replace(expiry, start=date.min, only=None)
    )
    days = [
        row.day
        for row in expired_counts_df.join(
            finished_days_df, "day", "left_semi"
        ).collect()
    ]
    return purge_table(run, catalog_table.name, expiry.on_days(days), **options)


def purge_older_than(
    run: Run,
    table: str,
    keep_days: int,
    *,
    today: date | str | None = None,
    date_column: str = DEFAULT_COLUMN,
    clock_column: str = "loaded_at",
    zone: str | None = None,
    **options: Unpack[PurgeOptions],
) -> PurgeResult:
    """Delete all rows dated more than `keep_days` days before `today`, with no lower bound.

    `today` defaults to the latest day in the table's `clock_column`, never the system date. If
    ingestion stalls, the cutoff stops advancing rather than gradually emptying the table; if
    nothing was ever loaded, nothing is deleted. This costs a column scan, and a single future-dated
    value shifts the whole retention window, so a scheduler that knows the date should pass it.
    """
    if keep_days < 0:
        raise InvalidArgument(f"cannot keep {keep_days} days")
    expiry = Expiry(date.min, date.min, date_column, Match.DAY, zone)
    catalog_table = get_purgeable_table(run, table, expiry, options.get("scope"))
    df = catalog_table.read()
    if today is None:
        load_day = calendar_day(df, replace(expiry, column=clock_column))
        today = df.agg(F.max(load_day)).first()[0]
    if today is not None:
        expiry = expiry.until(
            date.fromordinal(max(parse_day(today).toordinal() - keep_days, 1))
        )
    # Start at the earliest expired row to avoid logging every empty day since date.min.
    step_days = options.pop("step_days", None)
    log_ahead = options.pop("log_ahead", False)
    if step_days is not None or log_ahead:
        earliest_day = (
            deleted_rows(df, expiry).agg(F.min(calendar_day(df, expiry))).first()[0]
        )
        expiry = expiry.starting(earliest_day or expiry.end)
        return purge_table(
            run, table, expiry, step_days=step_days, log_ahead=log_ahead, **options
        )
    deleted_by_day = delete_expired(run, catalog_table.name, expiry, **options)
    expiry = expiry.starting(min(deleted_by_day, default=expiry.end))
    run.log_days(catalog_table.name, expiry)
    return PurgeResult(catalog_table.name, expiry, deleted_by_day)


def get_purgeable_table(
    run: Run, name: str, expiry: Expiry, scope: Column | None = None
) -> CatalogTable:
    """Return the table if it exists and supports the rule and scope, or raise InvalidArgument."""
    table = run.table(name)
    if run.storage.exists(f"{table.location}/_spark_metadata"):
        raise InvalidArgument(
            f"{table.name} is a stream's file sink, which tracks its own files"
        )
    check_no_ignored_files(run.spark, table.options)
    get_date_column_type(table.read(), expiry.column)
    if scope is not None:
        check_scope(table, expiry, scope)
    return table


def delete_expired(
    run: Run,
    name: str,
    expiry: Expiry,
    *,
    scope: Column | None = None,
    guard: Guard = no_guard,
    keeper: ExpiredRowSink | None = None,
) -> dict[date, int]:
    """Delete expired rows without writing the purge log, and return the deleted row count per day.

    The first attempt is optimistic and allows concurrent writes until the commit. On a write
    conflict, it retries once, holding the table lock throughout.
    """

    def run_attempt(
        table: CatalogTable, lock: Callable[[], AbstractContextManager]
    ) -> dict[date, int]:
        with _missing_files_as_conflict(table):
            attempt = PurgeAttempt(run, table, guard, keeper, lock)
            if table.partition_columns:
                return purge_partitions(attempt, expiry, scope)
            return rewrite_table(attempt, expiry)

    _check_deadline(guard, name, expiry)
    table = run.table(name)
    try:
        return run_attempt(table, partial(run.lock, table))
    except TableChanged as conflict:
        logger.warning("%s; starting again with the table locked", conflict)
        with run.lock(table):
            table.refresh()
            return run_attempt(table.current(), nullcontext)


def _check_deadline(guard: Guard, name: str, step: Expiry) -> None:
    if isinstance(guard, Deadline):
        guard.check(name, step)


@contextmanager
def _missing_files_as_conflict(table: CatalogTable) -> Iterator[None]:
    """Raise TableChanged if a listed file is missing on read, which implies a concurrent delete."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in _MISSING_FILE_ERROR_MARKERS):
            raise
        raise TableChanged(
            f"{table.name} lost a file while it was being purged"
        ) from error
