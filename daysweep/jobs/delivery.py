"""Stage and commit table writes so that an interrupted run can resume without duplicating rows.

An append is first written in full to a staging directory next to the table, and that path is
recorded. Its files are then renamed into the table one at a time. A later run that finds the record
moves any remaining files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame

from daysweep.errors import RetentionError
from daysweep.jobs.run import Run, StagedVersion
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.storage import files_of, parent_path


@contextmanager
def stage_rows(
    run: Run, table: CatalogTable, rows: DataFrame
) -> Iterator[StagedVersion]:
    """Stage rows in the table's layout. They are discarded on exit unless the caller keeps them."""
    with run.staging(table) as version:
        version.staged.insert(table.gathered(rows))
        yield version


def deliver(run: Run, table: CatalogTable, staging_dir: str) -> None:
    """Move any remaining staged files into the table. The caller must hold the table lock."""
    if not run.storage.exists(staging_dir):
        raise RetentionError(
            f"{staging_dir} is gone, and with it rows that {table.name} may lack"
        )
    table = table.current()
    staged_files = sorted(run.storage.files_under(staging_dir), key=parent_path)
    known_partitions = (
        table.partition_names() if staged_files and table.partition_columns else {}
    )
    for parent_dir, files in groupby(staged_files, parent_path):
        partition = parent_dir.removeprefix(staging_dir).strip("/")
        if partition and partition not in known_partitions.values():
            target_dir = _add_partition(run, table, partition)
        else:
            target_dir = (
                table.partition_location(partition) if partition else table.location
            )
        for path in files:
            run.storage.publish(path, target_dir)
    table.refresh()


def replace_contents(run: Run, table: CatalogTable, rows: DataFrame) -> None:
    """Overwrite the table with `rows`. If it is partitioned, overwrite only matching partitions."""
    with stage_rows(run, table, rows) as version:
        if not table.partition_columns:
            run.retire(table, files_of(table.snapshot()), table.location)
            version.replace_table()
            return
        staged_partitions = version.staged.partition_names()
        replaced_partitions = table.partition_names(table.among(staged_partitions))
        run.retire(
            table, files_of(table.read().filter(table.among(replaced_partitions)))
        )
        for key, name in staged_partitions.items():
            if key in replaced_partitions:
                version.replace_partition(replaced_partitions[key], name)
            else:
                version.add_partition(name)


def _add_partition(run: Run, table: CatalogTable, partition: str) -> str:
    """Add a partition in a new directory, as a dropped partition's may still hold purged rows."""
    location = f"{table.location}/{partition}"
    if run.storage.exists(location):
        location = run.storage.new_folder(table.versions_folder)
    table.add_partition(partition, location)
    return location
