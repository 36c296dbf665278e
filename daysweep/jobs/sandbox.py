"""Test a purge on an isolated copy before running it on the real tables."""

import atexit
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from daysweep.functions.columns import quote_identifier
from daysweep.jobs.batch import for_each_table
from daysweep.jobs.run import Run
from daysweep.sources.storage import Storage, unique_name


class Sandbox(Run):
    """A run with its own database and log, stored in the cluster's shared scratch directory.

    The directory is set by spark.checkpoint.dir. Result DataFrames read from the sandbox lazily, so
    it is kept until it is closed or the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        storage = Storage(spark)
        self.folder = storage.scratch_folder()
        self.tables_folder = f"{self.folder}/tables"
        super().__init__(
            spark, f"{self.folder}/log", f"sandbox_{unique_name()}", storage=storage
        )
        spark.sql(
            f"CREATE DATABASE {quote_identifier(self.database)} LOCATION ?",
            [self.tables_folder],
        )
        atexit.register(self.close)

    def store_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Save several DataFrames concurrently as unpartitioned tables."""
        for_each_table(self.spark, self.store, tables)

    def close(self) -> None:
        """Drop the sandbox database and delete its directory. Safe to call more than once."""
        atexit.unregister(self.close)
        is_session_active = self.spark.sparkContext._jsc is not None
        if is_session_active and self.storage.owns(self.folder):
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(self.database)} CASCADE"
            )
            self.storage.remove(self.folder)

    def __enter__(self) -> "Sandbox":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()
