"""Purge an unpartitioned table by rewriting the retained rows and swapping the table location.

The date column is scanned once for counting and the retained rows once for writing, both skipping
irrelevant row groups. No rows are shuffled, and a table with no expired rows is not rewritten. The
table's files are listed twice: at the start and at commit time.
"""

from datetime import date

from pyspark.sql import DataFrame

from daysweep.errors import InvalidArgument, TableChanged
from daysweep.jobs.attempt import PurgeAttempt
from daysweep.jobs.change import PendingPurge
from daysweep.jobs.counting import reconcile_counts, count_rows
from daysweep.jobs.run import StagedVersion
from daysweep.operators.counts import count_expired_per_day
from daysweep.operators.rows import surviving_rows
from daysweep.rules import Expiry
from daysweep.sources.storage import files_of, parent_path


def rewrite_table(attempt: PurgeAttempt, expiry: Expiry) -> dict[date, int]:
    """Atomically delete the expired rows and return the number deleted per day.

    Writers are blocked only during the commit. Files that they append during the rewrite are copied
    unfiltered, as if they had been written just after the purge.
    """
    run, table = attempt.run, attempt.table
    snapshot_df, snapshot_files = _snapshot_table(attempt)
    deleted_by_day = dict(count_expired_per_day(snapshot_df, expiry).collect())
    pending = PendingPurge(
        table.name, expiry, snapshot_df, sum(deleted_by_day.values()), snapshot_files
    )
    if not deleted_by_day:
        attempt.guard(pending)
        return deleted_by_day

    attempt.check_allowed(pending)
    attempt.stop_if_due(pending)
    with run.staging(table) as version:
        version.staged.insert(surviving_rows(snapshot_df, expiry))
        n_before, n_retained = count_rows(snapshot_df, version.staged.read())
        reconcile_counts(
            table.name, n_before, kept=n_retained, deleted=pending.n_deleted
        )
        with attempt.committing(pending):
            _, current_files = _snapshot_table(attempt)
            _copy_concurrent_appends(version, snapshot_files, current_files, n_retained)
            run.retire(table, current_files, table.location)
            version.replace_table()
    return deleted_by_day


def _snapshot_table(attempt: PurgeAttempt) -> tuple[DataFrame, frozenset[str]]:
    """Return a snapshot of the table and its file paths.

    Rejects files in subdirectories: Spark skips them, so a rewrite would lose their rows.
    """
    table = attempt.table
    snapshot_df = table.snapshot()
    files = files_of(snapshot_df)
    if subfolders := set(map(parent_path, files)) - {
        attempt.run.storage.qualify(table.location)
    }:
        raise InvalidArgument(
            f"{table.name} has files that Spark skips, in {min(subfolders)}"
        )
    return snapshot_df, files


def _copy_concurrent_appends(
    version: StagedVersion,
    snapshot_files: frozenset[str],
    current_files: frozenset[str],
    n_retained: int,
) -> None:
    """Copy files appended since the snapshot into the staged version."""
    table = version.table
    if not snapshot_files <= current_files:
        raise TableChanged(f"{table.name} was rewritten while it was being purged")
    if current_files != snapshot_files:
        appended_df = table.read_files(current_files - snapshot_files)
        version.staged.insert(appended_df)
        n_staged, n_appended = count_rows(version.staged.read(), appended_df)
        reconcile_counts(table.name, n_staged, kept=n_retained, appended=n_appended)
