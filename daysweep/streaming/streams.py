"""Structured Streaming file source, trigger and checkpoint configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    The checkpoint must be on shared storage and must never be reused by another query. Without an
    interval such as '1 minute', the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def read_arrivals(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
    max_file_age: str = _MAX_FILE_AGE,
) -> DataFrame:
    """Stream Parquet files from `source_dir` and its subdirectories using the given schema.

    The stream tracks files within `max_file_age` (such as '30d') of the newest file and ignores
    older ones. By default no files are skipped, so every file name is tracked indefinitely.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .parquet(source_dir)
    )
