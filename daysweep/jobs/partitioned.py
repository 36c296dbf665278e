"""Delete from a partitioned table, modifying only the partitions that contain expired rows.

Fully expired partitions are dropped. Partially expired partitions are rewritten to a staging
location and swapped in. Overwriting with the retained rows would handle neither case safely: it
leaves fully expired partitions in place, and a failure midway loses the other partitions.

Only one count per partition and one per day are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from daysweep.errors import InvalidArgument, TableChanged
from daysweep.functions.columns import column, resolve_field
from daysweep.functions.matching import (
    DATE,
    calendar_day,
    get_date_column_type,
    is_expired,
)
from daysweep.jobs.attempt import PurgeAttempt
from daysweep.jobs.change import Guard, PendingPurge
from daysweep.jobs.counting import reconcile_counts
from daysweep.jobs.run import Run
from daysweep.operators.counts import count_expired_per_day
from daysweep.operators.rows import deleted_rows, surviving_rows
from daysweep.rules import Expiry
from daysweep.sources.catalog import PARTITION_NAME, CatalogTable
from daysweep.sources.storage import Storage, files_of, parent_path

Deleter = Callable[[Expiry], dict[date, int]]
"""Deletes the expired rows of one step and returns the deleted row count per day."""


@dataclass(frozen=True)
class _PartitionRewrite:
    """A partially expired partition, identified by its catalog name."""

    name: str
    n_rows: int
    n_deleted: int


@dataclass(frozen=True)
class _PartitionChanges:
    """The partitions to drop and rewrite, a predicate matching both, and the files counted."""

    emptied: list[str]
    cuts: dict[str, _PartitionRewrite]
    touched: Column
    files: frozenset[str]
    deleted_by_day: dict[date, int]


def is_partitioned_by_date(table: CatalogTable, expiry: Expiry) -> bool:
    """Return whether the date column is a partition column, so entire partitions expire at once."""
    date_field = resolve_field(table.spark.table(table.sql_name), expiry.column)
    return date_field.name in table.partition_columns


def check_scope(table: CatalogTable, expiry: Expiry, scope: Column) -> None:
    """Reject a scope known to exclude expired rows, as their days would still be logged as done."""
    if not table.partition_columns:
        raise InvalidArgument(
            f"{table.name} has no partitions for a scope to choose from"
        )
    scoped_partitions = table.partition_names(scope)
    if is_partitioned_by_date(table, expiry):
        expired_partitions = table.partition_names(is_expired(table.read(), expiry))
        if excluded := [
            name
            for key, name in expired_partitions.items()
            if key not in scoped_partitions
        ]:
            raise InvalidArgument(
                f"the scope leaves out the expired partition {min(excluded)}"
            )


def purge_partitions(
    attempt: PurgeAttempt, expiry: Expiry, scope: Column | None
) -> dict[date, int]:
    """Delete expired rows from the partitions in scope and return the deleted row count per day.

    The commit is atomic per partition, but not across partitions. Raises TableChanged before
    modifying any partition if an affected one has been written to since it was counted.
    """
    run, table = attempt.run, attempt.table
    rows = table.read()
    changes = _plan_partition_changes(
        table, rows, expiry, lit(True) if scope is None else scope
    )
    n_deleted = sum(changes.deleted_by_day.values())
    affected_df = rows.filter(changes.touched)
    pending = PendingPurge(table.name, expiry, affected_df, n_deleted, changes.files)
    if not changes.cuts and not changes.emptied:
        attempt.guard(pending)
        return {}

    def check_files_unchanged() -> None:
        if files_of(table.read().filter(changes.touched)) != changes.files:
            raise TableChanged(f"{table.name} was written to while it was being purged")

    attempt.check_allowed(pending)
    attempt.stop_if_due(pending, check_files_unchanged)
    rewrite_df = rows.filter(table.among(changes.cuts))
    obsolete_files = files_of(rewrite_df) if table.managed else changes.files
    with run.staging(table) if changes.cuts else nullcontext() as version:
        retained_df = surviving_rows(rewrite_df, expiry)
        staged_names = (
            _stage_retained_rows(version.staged, retained_df, changes.cuts)
            if version
            else {}
        )
        with attempt.committing(pending, check_files_unchanged):
            run.retire(table, obsolete_files)
            for key, rewrite in changes.cuts.items():
                version.replace_partition(rewrite.name, staged_names[key])
            table.drop_partitions(changes.emptied)
    return changes.deleted_by_day


def make_daily_partition_deleter(
    run: Run, table: CatalogTable, expiry: Expiry, guard: Guard, fallback: Deleter
) -> Deleter:
    """Build a deleter for one-day steps that drops each day's partition without a Spark job.

    The range is counted once up front. This requires exactly one partition per day. `fallback`
    handles other tables, and any day that had no files when counted or has changed since.
    """
    rows = table.read()
    if (
        len(table.partition_columns) > 1
        or get_date_column_type(rows, expiry.column) != DATE
    ):
        return fallback
    expired_partitions_df = deleted_rows(table.partitions(), expiry)
    partition_by_day = dict(
        expired_partitions_df.select(column(expiry.column), PARTITION_NAME).collect()
    )
    files_by_dir = defaultdict(set)
    for path in files_of(deleted_rows(rows, expiry)):
        files_by_dir[parent_path(path)].add(path)
    dir_by_partition = _map_folders_to_partitions(
        table, partition_by_day.values(), files_by_dir
    )
    counts_by_day = dict(count_expired_per_day(rows, expiry).collect())

    def drop_daily_partition(step: Expiry) -> dict[date, int]:
        day = step.start
        partition = partition_by_day.get(step.start)
        if partition not in dir_by_partition or day not in counts_by_day:
            return fallback(step)
        location = dir_by_partition[partition]
        files = frozenset(files_by_dir[location])
        guard(
            PendingPurge(
                table.name, step, deleted_rows(rows, step), counts_by_day[day], files
            )
        )
        with run.lock(table):
            current_files = {
                f"{location}/{entry}" for entry in run.storage.glob(location, "[^._]*")
            }
            if current_files == files and table.current() == table:
                run.retire(table, [] if table.managed else files)
                table.drop_partitions([partition])
                return {day: counts_by_day[day]}
        return fallback(step)

    return drop_daily_partition


def _map_folders_to_partitions(
    table: CatalogTable, partitions: Collection[str], data_dirs: Collection[str]
) -> dict[str, str]:
    """Map partition names to the directories in `data_dirs`, which may be at any depth.

    Subdirectories of a partition are rejected: Spark skips them, so a drop or rewrite would lose
    their rows. The catalog is queried only for partitions whose path does not match their name.
    """
    partitions, dir_by_partition = set(partitions), {}
    for data_dir in data_dirs:
        base_path, *segments = data_dir.rsplit("/", len(table.partition_columns))
        if (
            name := "/".join(segments)
        ) in partitions and "=" not in base_path.removeprefix(table.home):
            dir_by_partition[name] = data_dir
    if len(dir_by_partition) < len(data_dirs):
        storage = Storage(table.spark)
        for name in partitions - dir_by_partition.keys():
            dir_by_partition[name] = storage.qualify(table.partition_location(name))
    if skipped_dirs := set(data_dirs) - set(dir_by_partition.values()):
        raise InvalidArgument(
            f"{table.name} has files that Spark skips, in {min(skipped_dirs)}"
        )
    return dir_by_partition


def _plan_partition_changes(
    table: CatalogTable, rows: DataFrame, expiry: Expiry, scope: Column
) -> _PartitionChanges:
    date_partitioned = is_partitioned_by_date(table, expiry)
    if date_partitioned:
        scope &= is_expired(rows, expiry)
    partitions = table.partition_names(scope)
    if not partitions:
        return _PartitionChanges([], {}, lit(False), frozenset(), {})
    counted_files = files_of(rows.filter(scope))
    try:
        _map_folders_to_partitions(
            table, partitions.values(), set(map(parent_path, counted_files))
        )
    except (InvalidArgument, AnalysisException) as error:
        if table.partition_names(scope) == partitions:
            raise
        raise TableChanged(
            f"the partitions of {table.name} changed as it was listed"
        ) from error
    expired_counts, deleted_by_day = _count_expired(table, rows.filter(scope), expiry)
    if not expired_counts.keys() <= partitions.keys():
        raise TableChanged(
            f"{table.name} gained a partition while it was being counted"
        )
    if date_partitioned:
        # Expired date partitions are dropped entirely, even if they are empty.
        return _PartitionChanges(
            sorted(partitions.values()), {}, scope, counted_files, deleted_by_day
        )

    is_affected = table.among(expired_counts)
    row_counts = _count_per_partition(table, rows.filter(is_affected))
    affected_files = files_of(rows.filter(is_affected))
    if (
        not affected_files <= counted_files
        or row_counts.keys() != expired_counts.keys()
    ):
        raise TableChanged(f"{table.name} was written to while it was being counted")
    rewrites = {
        key: _PartitionRewrite(partitions[key], row_counts[key], n)
        for key, n in expired_counts.items()
        if n != row_counts[key]
    }
    partitions_to_drop = sorted(
        partitions[key] for key in expired_counts.keys() - rewrites.keys()
    )
    return _PartitionChanges(
        partitions_to_drop, rewrites, is_affected, affected_files, deleted_by_day
    )


def _stage_retained_rows(
    staging_table: CatalogTable,
    retained_df: DataFrame,
    rewrites: Mapping[str, _PartitionRewrite],
) -> dict[str, str]:
    """Stage the retained rows, reconcile their counts and return the staged partition names."""
    staging_table.insert(retained_df)
    retained_counts = _count_per_partition(staging_table, staging_table.read())
    for key, rewrite in rewrites.items():
        reconcile_counts(
            rewrite.name,
            rewrite.n_rows,
            kept=retained_counts.get(key, 0),
            deleted=rewrite.n_deleted,
        )
    return staging_table.partition_names()


def _count_per_partition(table: CatalogTable, rows: DataFrame) -> dict[str, int]:
    counts_df = rows.groupBy(*map(column, table.partition_columns)).agg(
        count("*").alias("_n")
    )
    return dict(counts_df.select(table.partition_key, "_n").collect())


def _count_expired(
    table: CatalogTable, rows: DataFrame, expiry: Expiry
) -> tuple[dict[str, int], dict[date, int]]:
    """Count expired rows per partition key and per day in a single scan of the date column."""
    counts_df = (
        deleted_rows(rows, expiry)
        .groupBy(
            *map(column, table.partition_columns),
            calendar_day(rows, expiry).alias("_day"),
        )
        .agg(count("*").alias("_n"))
        .select(table.partition_key.alias("_key"), "_day", "_n")
    )
    totals = (
        counts_df.groupingSets([["_key"], ["_day"]], "_key", "_day")
        .agg(F.sum("_n"))
        .collect()
    )
    counts_by_partition = {key: n_rows for key, _, n_rows in totals if key is not None}
    counts_by_day = {day: n_rows for key, day, n_rows in totals if key is None}
    return counts_by_partition, counts_by_day
