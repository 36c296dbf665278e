"""Purge multiple tables in one run, driven by retention rules or a request queue.

All tables are validated before any is modified. They are then purged concurrently, so that small
tables and straggler tasks of large ones do not leave the cluster idle.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from daysweep.errors import InvalidArgument, TablesFailed
from daysweep.functions.columns import column
from daysweep.jobs.purge import delete_expired, purge_table, get_purgeable_table
from daysweep.jobs.run import Run
from daysweep.operators.requests import (
    count_deleted_per_request,
    is_valid,
    build_request_logs,
    resolve_requests,
)
from daysweep.rules import STANDARD_POLICY, Expiry, Policy
from daysweep.sources.datasets import create_small_df
from daysweep.sources.log import append_log, new_log_id

Setting = TypeVar("Setting")
Outcome = TypeVar("Outcome")

_MAX_CONCURRENT_TABLES = 8


def purge_tables(run: Run, expiries: Mapping[str, Expiry]) -> DataFrame:
    """Purge each table by its own rule and return before and after counts for reconciliation.

    Columns: `table_name`, `rows_before`, `n_deleted`, `rows_after` and `n_undated`. The last counts
    rows with a null date, which are never purged.
    """
    _check_tables(run, expiries)

    def purge_and_count(table_name: str, expiry: Expiry) -> tuple:
        rows_before = run.read(table_name).count()
        n_deleted = purge_table(run, table_name, expiry).n_deleted
        is_undated = column(expiry.column).isNull()
        rows_after, n_undated = (
            run.read(table_name).agg(count("*"), count_if(is_undated)).first()
        )
        return table_name, rows_before, n_deleted, rows_after, n_undated

    return create_small_df(
        run.spark,
        list(for_each_table(run.spark, purge_and_count, expiries).values()),
        "table_name string, rows_before bigint, n_deleted bigint, rows_after bigint, "
        "n_undated bigint",
    )


def apply_requests(
    run: Run, requests_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Process a queue of purge requests and return `request_id`, `valid`, `n_deleted`.

    All requests share an end date, so the earliest start covers the rest and each table is purged
    only once. Every valid request is still logged as a separate run and credited with the rows it
    would have deleted had the requests run sequentially.
    """
    resolved_df = resolve_requests(requests_df, policy)
    min_start_df = (
        resolved_df.filter(is_valid()).groupBy("table_name").agg(F.min("start_day"))
    )
    expiries = {
        name: policy.expiry.starting(start) for name, start in min_start_df.collect()
    }
    _check_tables(run, expiries)
    # Request IDs can repeat across executions, so derive the log ID from the time and row number.
    row_num = row_number().over(Window.orderBy("request_id", "table_name", "start_day"))
    runs_df = resolved_df.filter(is_valid()).withColumn(
        "request_id", row_num + new_log_id()
    )

    def purge_and_log(table_name: str, expiry: Expiry) -> list[tuple]:
        deleted_by_day = delete_expired(run, table_name, expiry)
        log_df = build_request_logs(
            runs_df.filter(col("table_name") == table_name), expiry.column
        )
        append_log(log_df.toDF("log_id", "line_no", "line"), run.log_path)
        return [(table_name, day, n_rows) for day, n_rows in deleted_by_day.items()]

    counts_by_table = for_each_table(run.spark, purge_and_log, expiries)
    deleted_counts_df = create_small_df(
        run.spark,
        [row for rows in counts_by_table.values() for row in rows],
        "table_name string, day date, n_deleted bigint",
    )
    return count_deleted_per_request(resolved_df, deleted_counts_df)


def for_each_table(
    spark: SparkSession,
    func: Callable[[str, Setting], Outcome],
    settings: Mapping[str, Setting],
) -> dict[str, Outcome]:
    """Call `func` for each table concurrently. Failures are raised together once all calls end."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name, setting)
            for name, setting in settings.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise TablesFailed(errors) from next(iter(errors.values()))
    return {name: future.result() for name, future in futures.items()}


def _check_tables(run: Run, expiries: Mapping[str, Expiry]) -> None:
    table_names = {
        get_purgeable_table(run, name, expiry).name for name, expiry in expiries.items()
    }
    if len(table_names) != len(expiries):
        raise InvalidArgument(f"{list(expiries)} names one table twice")
