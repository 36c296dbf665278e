"""Shared helpers for building small test DataFrames and inspecting results."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daysweep import Expiry, Run
from daysweep.sources.datasets import create_small_df

JULY_EXPIRY = Expiry("2016-07-11", "2016-07-14")

# JULY_EXPIRY covers ids 2 (duplicated) and 3; the middle day of its range has no rows.
PLAYS = [
    (1, date(2016, 7, 10)),
    (2, date(2016, 7, 11)),
    (2, date(2016, 7, 11)),
    (3, date(2016, 7, 13)),
    (4, date(2016, 7, 14)),
    (4, date(2016, 7, 14)),
    (5, None),
]
ALL_IDS = [1, 2, 2, 3, 4, 4, 5]
SURVIVING_IDS = [1, 4, 4, 5]
EXPIRED_IDS = [2, 2, 3]


def make_plays_df(
    spark: SparkSession, rows: Sequence[tuple] = tuple(PLAYS)
) -> DataFrame:
    """Build a DataFrame with an `id` column and a date-typed `date_time` column."""
    return create_small_df(spark, rows, "id int, date_time date").coalesce(2)


def make_dates_df(
    spark: SparkSession, values: Sequence[str | None], sql_type: str
) -> DataFrame:
    """Build a DataFrame with raw strings in `written`, cast to `sql_type` in `date_time`."""
    raw_df = create_small_df(spark, [(value,) for value in values], "written string")
    return raw_df.withColumn("date_time", col("written").cast(sql_type))


def make_log_df(spark: SparkSession, *logs: Sequence[str]) -> DataFrame:
    """Build a DataFrame of log lines, numbering the logs and their lines from 1."""
    rows = [
        (log_id, line_no, line)
        for log_id, lines in enumerate(logs, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, "log_id bigint, line_no bigint, line string")


def make_start_line(day: str, table: str = "plays") -> str:
    """Build the log line that marks the start of a day's delete."""
    return f"delete record... date_time={day} ,table={table}"


def make_finish_line(
    day: str, table: str = "plays", prefix_date: str | None = None
) -> str:
    """Build the log line for a finished delete. `prefix_date` defaults to the next day."""
    prefix_date = prefix_date or date.fromordinal(
        date.fromisoformat(day).toordinal() + 1
    )
    statement = f"delete from {table} where date_time = '{day}' ;"
    return f"delete {prefix_date} record finished... sql: {statement}"


def make_completed_log(*days: str, table: str = "plays") -> list[str]:
    """Build the log lines of a completed run over the given days."""
    lines = [
        line
        for day in days
        for line in (make_start_line(day, table), make_finish_line(day, table))
    ]
    return [*lines, "Delete record job finished..."]


JULY_LOG = make_completed_log("2016-07-11", "2016-07-12", "2016-07-13")


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def fail_after_call(owner: type, method: str) -> Iterator[None]:
    """Temporarily patch a method to run normally and then raise ConnectionError."""
    original_method = getattr(owner, method)

    def call_then_raise(*args):
        original_method(*args)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        yield


def make_run_in_new_session(run: Run) -> Run:
    """Create a run in a new Spark session that shares only the catalog and storage with `run`."""
    return Run(run.spark.newSession(), run.log_path, run.database)


def ids(df: DataFrame) -> list[int]:
    """Return the sorted `id` values, including duplicates."""
    return sorted(row.id for row in df.select("id").collect())


def row_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.collect()))


def read_log_lines(run: Run) -> list[str]:
    """Return the run's log lines in order."""
    return [row.line for row in sorted(run.log().collect())]


def to_local_path(path: str) -> Path:
    """Convert a `file:` URI to a local Path."""
    return Path(path.removeprefix("file:"))


def data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    files = to_local_path(str(directory)).rglob("[!._]*")
    return {path: path.stat().st_mtime_ns for path in files if path.is_file()}
