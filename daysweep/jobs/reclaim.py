"""Manage a table's retired directories, which still contain the expired rows.

A purge leaves the old files in place, for in-flight queries and for rollback, and records which
ones it has accounted for. A session with stale table metadata keeps inserting into the old
directory, so any unrecorded file there contains rows that are missing from the table.

This library only deletes directories created by the current run. For older ones, it verifies that
they are no longer needed and reports them for their owner to delete.
"""

import logging
from collections import defaultdict
from dataclasses import dataclass

from daysweep.jobs.counting import reconcile_counts, count_rows
from daysweep.jobs.delivery import deliver, stage_rows
from daysweep.jobs.run import RETIRED, Run
from daysweep.session import check_no_ignored_files
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.records import read_records, write_record
from daysweep.sources.storage import Storage, files_of, is_within, parent_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RetiredFolder:
    """A recorded directory that the table no longer uses. `stranded` holds its unrecorded files."""

    path: str
    files: frozenset[str]
    stranded: frozenset[str]
    is_busy: bool

    @property
    def is_needed(self) -> bool:
        return self.is_busy or bool(self.stranded)


def recover_inserts(run: Run, table: str) -> int:
    """Copy late inserts from an unpartitioned table's retired directories into the table.

    Each row is copied exactly once, even if an earlier recovery was interrupted. Returns the number
    of rows found.
    """
    catalog_table, n_recovered = run.table(table), 0
    if catalog_table.partition_columns or not any(
        retired.is_needed
        for retired in _find_retired_folders(run.storage, catalog_table)
    ):
        return n_recovered
    check_no_ignored_files(run.spark, catalog_table.options)
    with run.lock(catalog_table):
        catalog_table = catalog_table.current()
        catalog_table.refresh()
        for record in read_records(run.storage, catalog_table, RETIRED).values():
            if _has_pending_copies(run.storage, record):
                deliver(run, catalog_table, record["copies"])
        for retired in _find_retired_folders(run.storage, catalog_table):
            if files := sorted(
                path for path in retired.stranded if parent_path(path) == retired.path
            ):
                n_recovered += _recover_files(run, catalog_table, retired.path, files)
    return n_recovered


def reclaim_storage(run: Run, table: str, *, sole_writer: bool = False) -> list[str]:
    """Recover late inserts, then delete the table's retired directories that this run created.

    Returns the remaining retired directories. The retirement records are kept so that future late
    inserts can be detected, unless this run is the table's `sole_writer`.
    """
    catalog_table = run.table(table)
    retired_folders = _find_retired_folders(run.storage, catalog_table)
    if any(retired.is_needed for retired in retired_folders):
        recover_inserts(run, table)
        retired_folders = _find_retired_folders(run.storage, catalog_table.current())
    remaining = []
    for retired in retired_folders:
        if retired.is_needed:
            logger.warning(
                "%s may hold rows that %s lacks", retired.path, catalog_table.name
            )
        if run.storage.owns(retired.path) and not retired.is_needed:
            _remove_folder(run.storage, catalog_table, retired.path)
        elif retired.files:
            remaining.append(retired.path)
    if sole_writer:
        for folder, record in read_records(run.storage, catalog_table, RETIRED).items():
            if run.storage.owns(folder) and not any(
                map(run.storage.exists, record["folders"])
            ):
                run.storage.remove(folder)
    return remaining


def unused_folders(table: CatalogTable) -> list[str]:
    """Return the table's retired directories, from any run, whose files are all accounted for."""
    retired_folders = _find_retired_folders(Storage(table.spark), table)
    return [
        retired.path
        for retired in retired_folders
        if retired.files and not retired.is_needed
    ]


def unexplained_folders(table: CatalogTable) -> list[str]:
    """Return directories with data files that the table does not read, excluding `unused_folders`.

    These contain late inserts, or the output of a job that crashed or is still running.
    """
    storage = Storage(table.spark)
    all_files = storage.files_under(table.home) | storage.files_under(
        table.versions_folder
    )
    return sorted(
        {*map(parent_path, all_files)}
        - _get_active_folders(table)
        - {*unused_folders(table)}
    )


def _find_retired_folders(
    storage: Storage, table: CatalogTable
) -> list[_RetiredFolder]:
    recorded_files = defaultdict(set)
    pending_folders = set()
    for record in read_records(storage, table, RETIRED).values():
        for folder, files in record["folders"].items():
            recorded_files[folder].update(files)
        if _has_pending_copies(storage, record):
            pending_folders.update(record["folders"])
    table_roots = [
        storage.qualify(root) for root in (table.home, table.versions_folder)
    ]
    existing_folders = [
        folder
        for folder in sorted(recorded_files)
        if any(is_within(folder, root) for root in table_roots)
        and storage.exists(folder)
    ]
    active_folders = {storage.qualify(table.location)}
    if existing_folders and table.partition_columns:
        active_folders |= _get_active_folders(table)
    retired_folders = []
    for folder in existing_folders:
        if not any(is_within(active, folder) for active in active_folders):
            files = storage.files_under(folder)
            is_busy = folder in pending_folders or storage.exists(
                f"{folder}/_temporary"
            )
            retired_folders.append(
                _RetiredFolder(folder, files, files - recorded_files[folder], is_busy)
            )
    return retired_folders


def _remove_folder(storage: Storage, table: CatalogTable, folder: str) -> None:
    """Delete a directory, and its parent version if this run staged it and no partitions remain."""
    storage.remove(folder)
    parent = parent_path(folder)
    is_version_folder = parent_path(parent) == storage.qualify(table.versions_folder)
    if (
        is_version_folder
        and storage.owns(parent)
        and not storage.glob(parent, "[^._]*")
    ):
        storage.remove(parent)


def _has_pending_copies(storage: Storage, record: dict) -> bool:
    return "copies" in record and bool(storage.files_under(record["copies"]))


def _recover_files(run: Run, table: CatalogTable, folder: str, files: list[str]) -> int:
    late_df = table.read_files(files)
    with stage_rows(run, table, late_df) as version:
        n_rows, n_copied = count_rows(late_df, version.staged.read())
        reconcile_counts(folder, n_rows, copied=n_copied)
        staged_path = version.keep()
        write_record(
            run.storage,
            table,
            RETIRED,
            {"folders": {folder: files}, "copies": staged_path},
        )
    deliver(run, table, staged_path)
    logger.warning(
        "%s: recovered %d rows that were inserted into %s", table.name, n_rows, folder
    )
    return n_rows


def _get_active_folders(table: CatalogTable) -> set[str]:
    return set(map(parent_path, files_of(table.read())))
