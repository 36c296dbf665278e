"""Read and write the append-only Parquet progress log, and import or export it as plain text."""

import io
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, shiftrightunsigned, xxhash64

from daysweep.sources.storage import (
    Storage,
    unique_name,
    writer_without_success_marker,
    escape_glob,
)
from daysweep.sources.text import read_lines

LOG_SCHEMA = "log_id bigint, line_no bigint, line string"


def new_log_id() -> int:
    """Generate a log ID from the current time in microseconds, so runs sort by start time."""
    return time.time_ns() // 1_000


def append_log(lines_df: DataFrame, path: str) -> None:
    """Append `log_id`, `line_no`, `line` rows to the log.

    Each append uses its own subdirectory. Concurrent writers to one directory would share
    temporary files, and the first to commit would delete the others' output.
    """
    typed_df = lines_df.selectExpr(
        "CAST(log_id AS bigint)", "CAST(line_no AS bigint)", "line"
    )
    typed_df.write.parquet(f"{path}/append={unique_name()}")


def append_log_from_driver(storage: Storage, lines: pa.Table, path: str) -> None:
    """Append driver-side lines to the log. Takes milliseconds because it runs no Spark job."""
    buffer = io.BytesIO()
    pq.write_table(lines, buffer)
    storage.write(
        f"{storage.new_folder(path, 'append=')}/lines.parquet", buffer.getvalue()
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all log lines, or return an empty DataFrame if the log does not exist yet."""
    reader = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(*([escape_glob(path)] if Storage(spark).exists(path) else []))


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text logs as `log_id`, `line_no`, `line` rows for analysis or appending.

    Each file is one log. Its ID is a hash of its path, and is negative so that it sorts before the
    runs logged by this library.
    """
    log_id = -1 - shiftrightunsigned(xxhash64("file"), 1)
    return read_lines(spark, path).select(log_id.alias("log_id"), "line_no", "line")


def write_text_log(log_df: DataFrame, target: str) -> None:
    """Export a log as plain text to a new directory, ordered by run and line number.

    The sort uses range partitioning, so even a single large log is written in parallel.
    Concatenating the files in name order gives the full text. Embedded newlines are escaped as a
    backslash and an n, so the text after them cannot be mistaken for a separate log line.
    """
    escaped = replace("line", lit("\n"), lit(r"\n"))
    with Storage(log_df.sparkSession).publishing(target) as staging_dir:
        writer_without_success_marker(
            log_df.orderBy("log_id", "line_no").select(escaped)
        ).text(staging_dir)
