"""Move expired rows into an archive table instead of discarding them."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame

from daysweep.errors import InvalidArgument
from daysweep.jobs.change import PurgeResult
from daysweep.jobs.purge import PurgeOptions, purge_table
from daysweep.jobs.run import Run
from daysweep.operators.rows import deleted_rows
from daysweep.rules import Expiry
from daysweep.sources.catalog import CatalogTable


@dataclass(frozen=True)
class Archive:
    """An append-only sink that stores expired rows unchanged."""

    table: str

    def contents(self, expired_df: DataFrame, expiry: Expiry) -> DataFrame:
        """Return the expired rows unchanged."""
        return expired_df

    def accounts_for(self, sink_df: DataFrame, expiry: Expiry) -> int:
        """Count the archived rows that match the expiry."""
        return deleted_rows(sink_df, expiry).count()

    def tidy(self, run: Run, expiry: Expiry) -> None:
        """Do nothing, since appended rows need no post-processing."""


def create_archive(run: Run, table: str, archive: str) -> CatalogTable:
    """Get or create an archive table with the source table's schema and partitioning."""
    source = run.table(table)
    return run.ensure_table(archive, source.schema, source.partition_columns)


def archive_and_purge(
    run: Run, table: str, archive: str, expiry: Expiry, **options: Unpack[PurgeOptions]
) -> PurgeResult:
    """Archive expired rows, then purge them after verifying that all were archived.

    The `guard`, if given, is called between the two writes.
    """
    return purge_table(
        run, table, expiry, **options, keeper=archiving(run, table, archive)
    )


def archiving(run: Run, table: str, archive: str) -> Archive:
    """Build a sink to pass as `keeper` to any purge of the table. Any archive layout is allowed."""
    source = run.table(table)
    target = run.table(archive)
    if source.name == target.name:
        raise InvalidArgument(f"{source.name} cannot be its own archive")
    target.check_columns(source.schema)
    return Archive(target.name)
