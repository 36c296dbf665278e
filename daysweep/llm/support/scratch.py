"""Materialize intermediate results as Parquet on shared storage, so they survive executor loss.

Materializing also truncates lineage and gives Spark accurate size statistics. Joins broadcast the
table only below the session's threshold; otherwise adaptive query execution splits skewed keys.
"""

from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from daysweep.sources.storage import Storage, unique_name, escape_glob


class ScratchDir:
    """A new folder under `spark.checkpoint.dir`. A `with` block removes it at its end."""

    def __init__(self, spark: SparkSession) -> None:
        self._storage = Storage(spark)
        self._folder = self._storage.scratch_folder()

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{unique_name()}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._storage.remove(self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage for reuse. The files are kept until the application ends."""
    return ScratchDir(df.sparkSession).store(df)
