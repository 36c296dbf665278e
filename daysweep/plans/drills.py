"""Recovery drills that deliberately interrupt a purge in a sandbox and then rerun it.

Use them to check the state left by a stop or failure on your own data and cluster.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from daysweep.errors import PurgeStopped, RetentionError
from daysweep.jobs.archive import archive_and_purge, create_archive
from daysweep.jobs.change import PendingPurge, stop_at
from daysweep.jobs.purge import purge_table
from daysweep.jobs.run import Run
from daysweep.jobs.sandbox import Sandbox
from daysweep.operators.counts import deleted_counts, totals
from daysweep.operators.logs import parse_log
from daysweep.plans import sql
from daysweep.plans.previews import EXACT
from daysweep.plans.rehearsals import vacuum_and_read, create_sandbox
from daysweep.rules import DEFAULT_COLUMN, DEFAULT_TABLE
from daysweep.session import batched_listing
from daysweep.sources.datasets import read_dataset, create_small_df

_NEW_YEAR = date(2017, 1, 1)
_PROMOTION_DAY = date(2016, 11, 11)


def purge_retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a purge just before it commits, retry, and return table and log counts per attempt."""

    def raise_connection_error(pending: PendingPurge) -> None:
        raise ConnectionError("drill: the catalog is out of reach")

    attempts = []
    with create_sandbox(spark, data_dir, DEFAULT_TABLE) as run:
        job = partial(purge_table, run, DEFAULT_TABLE, EXACT)
        for attempt_no, attempt in enumerate(
            (partial(job, guard=raise_connection_error), job), start=1
        ):
            succeeded = _try_run(attempt, unless=ConnectionError)
            attempts.append(
                (attempt_no, succeeded, *_read_totals(run), run.log().count())
            )
    return create_small_df(
        spark,
        attempts,
        "attempt int, succeeded boolean, table_rows bigint, rows_in_range bigint, log_lines bigint",
    )


FAILURE_AND_RETRY_SQL = f"""
WITH plays AS (SELECT {sql.in_range("date_time")} AS expired FROM user_album_play_day)
SELECT 1 AS attempt, false AS succeeded, count(*) AS table_rows,
       count(*) FILTER (expired) AS rows_in_range, CAST(0 AS BIGINT) AS log_lines
FROM plays
UNION ALL
SELECT 2, true, count(*) FILTER (NOT expired), 0, 589 FROM plays
"""


def purge_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a day-partitioned purge at 2017-01-01, restart it, and return counts per attempt.

    Each attempt is a separate run, so the restart relies only on the state of the table.
    """
    step_days = (_NEW_YEAR - EXACT.start).days
    attempts = []
    with Sandbox(spark) as sandbox, batched_listing(spark):
        plays_df = read_dataset(spark, data_dir, DEFAULT_TABLE)
        rows_before = (
            sandbox.store(DEFAULT_TABLE, plays_df, [DEFAULT_COLUMN]).read().count()
        )
        for attempt_no, options in enumerate(
            ({"guard": stop_at(_NEW_YEAR)}, {}), start=1
        ):
            run = Run(spark, sandbox.log_path, sandbox.database)
            job = partial(
                purge_table, run, DEFAULT_TABLE, EXACT, step_days=step_days, **options
            )
            completed = _try_run(job, unless=PurgeStopped)
            rows_after, rows_in_range = _read_totals(run)
            attempts.append(
                (
                    attempt_no,
                    completed,
                    rows_before,
                    rows_before - rows_after,
                    rows_after,
                    rows_in_range,
                )
            )
            rows_before = rows_after
    return create_small_df(
        spark,
        attempts,
        "attempt int, completed boolean, rows_before bigint, n_deleted bigint, rows_after bigint, "
        "rows_in_range bigint",
    )


STOP_AND_RESTART_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n,
           count(*) FILTER ({sql.in_range("date_time", end="2017-01-01")}) AS early,
           count(*) FILTER ({sql.in_range("date_time", start="2017-01-01")}) AS late
    FROM user_album_play_day
)
SELECT 1 AS attempt, false AS completed, n AS rows_before, early AS n_deleted,
       n - early AS rows_after, late AS rows_in_range
FROM counts
UNION ALL
SELECT 2, true, n - early, late, n - early - late, 0 FROM counts
"""


def purge_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop between archiving and purging, rerun twice, and return the table and archive rows."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    create_archive(run, DEFAULT_TABLE, "archive")
    job = partial(archive_and_purge, run, DEFAULT_TABLE, "archive", EXACT)
    run_expecting_stop(partial(job, guard=stop_at(EXACT.start)))
    job()
    job()
    table_df = vacuum_and_read(run, DEFAULT_TABLE).withColumn("stored_in", lit("table"))
    return table_df.unionByName(
        run.read("archive").withColumn("stored_in", lit("archive"))
    )


TABLE_AND_ARCHIVE_SQL = f"""
SELECT *, CASE WHEN {sql.in_range("date_time")} THEN 'archive' ELSE 'table' END AS stored_in
FROM user_album_play_day
"""


def purge_with_write_ahead_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a purge with write-ahead logging on a peak day and return daily log and row counts."""
    run = Sandbox(spark)
    run.store(
        DEFAULT_TABLE, read_dataset(spark, data_dir, DEFAULT_TABLE), [DEFAULT_COLUMN]
    )
    options = {"log_ahead": True, "guard": stop_at(_PROMOTION_DAY)}
    run_expecting_stop(partial(purge_table, run, DEFAULT_TABLE, EXACT, **options))

    remaining_counts_df = deleted_counts(run.read(DEFAULT_TABLE), EXACT)
    return (
        remaining_counts_df.join(parse_log(run.log()), "day", "left")
        .groupBy("day")
        .agg(
            count_if(col("kind") == "start").alias("n_started"),
            count_if(col("kind") == "finish").alias("n_finished"),
            F.max("n_deleted").alias("rows_left"),
        )
    )


DAYS_AFTER_KILL_SQL = f"""
SELECT day, CAST(day <= DATE '2016-11-11' AS BIGINT) AS n_started,
       CAST(day < DATE '2016-11-11' AS BIGINT) AS n_finished,
       count(date_time) FILTER (day >= DATE '2016-11-11') AS rows_left
FROM ({sql.days()}) LEFT JOIN user_album_play_day ON date_time = day GROUP BY day
"""


def run_expecting_stop(attempt: Callable[[], object]) -> None:
    """Run a job and raise `RetentionError` if its guard does not stop it."""
    if _try_run(attempt, unless=PurgeStopped):
        raise RetentionError("the drill failed to stop its run")


def _try_run(attempt: Callable[[], object], unless: type[Exception]) -> bool:
    try:
        attempt()
    except unless:
        return False
    return True


def _read_totals(run: Run) -> tuple[int, int]:
    return tuple(totals(run.read(DEFAULT_TABLE), EXACT).first())
