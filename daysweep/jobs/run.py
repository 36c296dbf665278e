"""Shared context for the jobs in a run: a database, a progress log and the directories created."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daysweep.operators.spine import delete_log
from daysweep.rules import Expiry
from daysweep.sources.catalog import CatalogTable, create_table
from daysweep.sources.lock import table_lock
from daysweep.sources.log import append_log, new_log_id, read_log
from daysweep.sources.records import write_record
from daysweep.sources.storage import Storage, parent_path

LOCK_WAIT_SECONDS = 3600
RETIRED = "retired"


@dataclass
class StagedVersion:
    """Staged data for a table or some of its partitions, not yet visible to readers.

    `in_use` is set before the catalog update, because a failed update may still have taken effect.
    """

    table: CatalogTable
    staged: CatalogTable
    in_use: bool = False

    def keep(self) -> str:
        """Exclude the staged files from staging cleanup and return their directory."""
        self.in_use = True
        return self.staged.location

    def replace_table(self) -> None:
        """Point an unpartitioned table at the staged files."""
        self.table.set_location(self.keep())

    def replace_partition(self, partition: str, staged_partition: str) -> None:
        """Point an existing partition at a staged partition's files."""
        self.table.set_location(f"{self.keep()}/{staged_partition}", partition)

    def add_partition(self, partition: str) -> None:
        """Register a staged partition as a new partition of the table."""
        self.table.add_partition(partition, f"{self.keep()}/{partition}")


class Run:
    """One execution of a job or a service.

    Table names are unqualified. The database defaults to the session's current database.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        database: str | None = None,
        lock_wait_seconds: float = LOCK_WAIT_SECONDS,
        storage: Storage | None = None,
    ) -> None:
        self.spark = spark
        self.log_path = log_path
        self.database = database or spark.catalog.currentDatabase()
        self.lock_wait_seconds = lock_wait_seconds
        self.storage = storage or Storage(spark)

    def table(self, name: str) -> CatalogTable:
        """Look up a table. Raises InvalidArgument for an invalid name or an unsupported table."""
        return CatalogTable.find(self.spark, self.database, name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents."""
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Save a DataFrame as a new table."""
        table = create_table(self.spark, self.database, name, df.schema, partition_by)
        table.insert(table.gathered(df))
        return table

    def ensure_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> CatalogTable:
        """Return the named table, creating an empty one if it does not exist."""
        return create_table(
            self.spark, self.database, name, schema, partition_by, exist_ok=True
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows safely, even during a concurrent purge. Ingestion jobs should use this method.

        Rows are never written to a directory that is being retired or that contains purged rows.
        """
        table = self.table(name)
        with self.lock(table):
            # The session caches the table's location, which a purge may have changed.
            df.sparkSession.catalog.refreshTable(table.sql_name)
            if table.partition_columns:
                for partition in table.abandoned_partitions(df):
                    table.add_partition(
                        partition, self.storage.new_folder(table.versions_folder)
                    )
            table.insert(df)

    def lock(self, table: CatalogTable) -> AbstractContextManager[None]:
        """Return a context manager that acquires the table lock on entry."""
        return table_lock(table, self.lock_wait_seconds)

    @contextmanager
    def staging(self, table: CatalogTable) -> Iterator[StagedVersion]:
        """Yield an empty staged version of the table, and delete it on exit unless it is in use."""
        folder = self.storage.new_folder(table.versions_folder)
        version = None
        try:
            with table.twin(folder) as staging_table:
                version = StagedVersion(table, staging_table)
                yield version
        finally:
            if version is None or not version.in_use:
                self.storage.remove(folder)

    def retire(
        self, table: CatalogTable, files: Iterable[str], folder: str | None = None
    ) -> None:
        """Record files as retired, under `folder` if given, otherwise under each file's parent.

        The record is written ahead of the change and has no effect while the directory is in use.
        """
        folder = folder and self.storage.qualify(folder)
        files_by_folder = defaultdict(list, {folder: []} if folder else {})
        for path in sorted(files):
            files_by_folder[folder or parent_path(path)].append(path)
        if files_by_folder:
            write_record(self.storage, table, RETIRED, {"folders": files_by_folder})

    def log(self) -> DataFrame:
        """Read the progress log, with columns `log_id`, `line_no` and `line`."""
        return read_log(self.spark, self.log_path)

    def log_days(
        self,
        table: str,
        expiry: Expiry,
        step: Expiry | None = None,
        log_id: int | None = None,
    ) -> None:
        """Append progress log lines for a completed date range, or for one completed step of it."""
        lines_df = delete_log(self.spark, table, expiry, step)
        log_df = lines_df.select(
            lit(log_id or new_log_id()).alias("log_id"),
            col("seq").alias("line_no"),
            "line",
        )
        append_log(log_df, self.log_path)
