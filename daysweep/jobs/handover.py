"""Hand off expired rows to a sink table exactly once before deleting them.

Two tables cannot be updated atomically, so an interrupted run may leave rows in both. A retry
cannot deduplicate by value, because identical rows may be distinct records. Instead, the source
table first gets a marker recording the files and date range involved. While any of those files
remains in the table, only a purge that completes the handoff may modify it.
"""

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct

from daysweep.errors import CountMismatch, UnfinishedHandover
from daysweep.functions.matching import is_expired
from daysweep.jobs.change import PendingPurge
from daysweep.jobs.counting import reconcile_counts
from daysweep.jobs.delivery import deliver, stage_rows
from daysweep.jobs.run import Run
from daysweep.operators.rows import deleted_rows
from daysweep.rules import Expiry
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from daysweep.sources.records import read_record, write_record
from daysweep.sources.storage import files_of, source_file

_HANDOFF_KEY = "handover"


class ExpiredRowSink(Protocol):
    """A table that stores another table's expired rows, either as is or transformed."""

    table: str

    def contents(self, expired_df: DataFrame, expiry: Expiry) -> DataFrame:
        """Return the rows to append to the sink for these expired rows."""

    def accounts_for(self, kept: DataFrame, expiry: Expiry) -> int:
        """Return how many source rows in the date range the sink rows in `kept` may represent."""

    def tidy(self, run: Run, expiry: Expiry) -> None:
        """Clean up after each append, with the table locked. Must be idempotent."""


@dataclass(frozen=True)
class HandoffBatch:
    """The rows in `files` that expire under `expiry`, staged in `folder` for `target`."""

    record: str
    target: str
    expiry: Expiry
    files: frozenset[str]
    folder: str


def get_pending_handoffs(run: Run, table: CatalogTable) -> list[HandoffBatch]:
    """Return batches handed off but not yet deleted, limited to the files still in the table."""
    if _HANDOFF_KEY not in table.notes:
        return []
    table_files, batches = files_of(table.read()), []
    for record in json.loads(table.notes[_HANDOFF_KEY]):
        manifest = read_record(run.storage, record)
        if files := table_files.intersection(manifest["files"]):
            expiry = Expiry(**manifest["expiry"])
            batches.append(
                HandoffBatch(
                    record, manifest["target"], expiry, files, manifest["folder"]
                )
            )
    return batches


def check_covers_pending_handoffs(
    prior_batches: list[HandoffBatch],
    keeper: ExpiredRowSink | None,
    pending: PendingPurge,
) -> None:
    """Reject a purge that would lose track of which rows have already been handed off."""
    for batch in prior_batches:
        same_target = keeper is not None and keeper.table == batch.target
        if not (
            same_target
            and pending.expiry.covers(batch.expiry)
            and batch.files <= pending.files
        ):
            raise UnfinishedHandover(
                f"{pending.table} has an unfinished handover to {batch.target} of the days from "
                f"{batch.expiry.start} up to {batch.expiry.end}; run that purge again first"
            )


def hand_off_expired_rows(
    run: Run,
    table: CatalogTable,
    keeper: ExpiredRowSink,
    pending: PendingPurge,
    prior_batches: list[HandoffBatch],
    lock_and_validate: Callable[[], AbstractContextManager],
) -> CatalogTable:
    """Ensure the sink covers all rows pending deletion, and return the table with its marker.

    `lock_and_validate` locks the source table and raises if it has changed since it was counted.
    """
    target = run.table(keeper.table)
    expiry = pending.expiry
    missing_df = _exclude_handed_off_rows(
        deleted_rows(pending.rows, expiry), prior_batches
    )
    staging_dirs = [batch.folder for batch in prior_batches]
    if n_missing := _count_missing(missing_df, pending, prior_batches):
        with stage_rows(run, target, keeper.contents(missing_df, expiry)) as version:
            n_staged = keeper.accounts_for(version.staged.read(), expiry)
            reconcile_counts(target.name, n_missing, prepared=n_staged)
            with lock_and_validate():
                staging_dirs.append(version.keep())
                manifest = {
                    "target": target.name,
                    "expiry": expiry.as_plain(),
                    "folder": staging_dirs[-1],
                }
                manifest["files"] = sorted(pending.files)
                record = write_record(run.storage, table, _HANDOFF_KEY, manifest)
                records = [*(batch.record for batch in prior_batches), record]
                table = table.with_note(_HANDOFF_KEY, json.dumps(records))
    with run.lock(target):
        for staging_dir in staging_dirs:
            deliver(run, target, staging_dir)
        keeper.tidy(run, expiry)
        n_in_sink = keeper.accounts_for(run.read(target.name), expiry)
    if n_in_sink < pending.n_deleted:
        raise CountMismatch(
            f"{target.name} accounts for {n_in_sink} of {pending.n_deleted} rows"
        )
    return table


def has_handoff_marker(table: CatalogTable) -> bool:
    """Return whether a handoff has started and its marker has not been cleared."""
    return _HANDOFF_KEY in table.notes


def clear_handoff_marker(table: CatalogTable) -> CatalogTable:
    """Remove the marker so that a later file with the same name is not treated as handed off."""
    return table.with_note(_HANDOFF_KEY, None) if has_handoff_marker(table) else table


def _count_missing(
    missing_df: DataFrame, pending: PendingPurge, prior_batches: list[HandoffBatch]
) -> int:
    """Count rows not yet handed off. Scans only if files or days were added since a prior batch."""
    if not prior_batches:
        return pending.n_deleted
    if any(
        pending.files <= batch.files and batch.expiry.covers(pending.expiry)
        for batch in prior_batches
    ):
        return 0
    return missing_df.count()


def _exclude_handed_off_rows(
    expired_df: DataFrame, prior_batches: list[HandoffBatch]
) -> DataFrame:
    if not prior_batches:
        return expired_df
    expired_flags = array(
        *(is_expired(expired_df, batch.expiry) for batch in prior_batches)
    )
    tagged_df = expired_df.select(
        struct("*").alias("row"),
        source_file().alias("file"),
        expired_flags.alias("expires_under"),
    )
    file_batches = [
        (path, index)
        for index, batch in enumerate(prior_batches)
        for path in batch.files
    ]
    handed_off_df = create_small_df(
        expired_df.sparkSession, file_batches, "consigned string, number int"
    )
    is_handed_off = (col("file") == col("consigned")) & col("expires_under")[
        col("number")
    ]
    return tagged_df.join(handed_off_df, is_handed_off, "left_anti").select("row.*")
