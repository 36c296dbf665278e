"""Process queued purge requests: a `request_id` plus raw user input in `start_arg` and `table_arg`.

The arguments are only compared and parsed as data, never interpolated into SQL.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from daysweep.functions.dates import day_literal, parse_iso_date
from daysweep.functions.log_lines import build_log_line
from daysweep.rules import STANDARD_POLICY, Policy

REQUEST_SCHEMA = "request_id bigint, start_arg string, table_arg string"

_POSITIONS_PER_BLOCK = 4096


def resolve_requests(
    requests: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Apply defaults and validate each request. Arguments are case-sensitive and not trimmed.

    Columns: `request_id`, `start_day`, `table_name`, `status`, `n_days`. The status is the first
    match among 'bad_start', 'bad_table', 'nothing_to_do' and 'ready'. An invalid argument resolves
    to null, as does the request's `n_days`.
    """
    start = _or_default(col("start_arg"), policy.expiry.start.isoformat())
    table = _or_default(col("table_arg"), policy.default_table)
    resolved = requests.select(
        "request_id",
        parse_iso_date(start).alias("start_day"),
        when(table.isin(*policy.tables), table).alias("table_name"),
    )
    days_to_end = datediff(day_literal(policy.expiry.end), "start_day")
    status = (
        when(col("start_day").isNull(), "bad_start")
        .when(col("table_name").isNull(), "bad_table")
        .when(days_to_end <= 0, "nothing_to_do")
        .otherwise("ready")
    )
    n_days = when(is_valid(), greatest(days_to_end, lit(0)))
    return resolved.withColumns({"status": status, "n_days": n_days})


def is_valid() -> Column:
    """Return whether a resolved request has valid arguments. An empty range is still valid."""
    return col("start_day").isNotNull() & col("table_name").isNotNull()


def expand_request_days(resolved: DataFrame) -> DataFrame:
    """Expand each valid request into one row per day.

    Columns: `request_id`, `table_name`, `day`, `day_no` (1-based).
    """
    expanded = _replicate_requests(
        resolved.filter(col("status") == "ready"), col("n_days"), "day_no"
    )
    day = date_add("start_day", col("day_no") - 1)
    return expanded.select("request_id", "table_name", day.alias("day"), "day_no")


def build_request_logs(resolved: DataFrame, date_column: str) -> DataFrame:
    """Build the log lines (`request_id`, `seq`, `line`) for each valid request."""
    n_days = col("n_days").cast("bigint")
    expanded = _replicate_requests(resolved.filter(is_valid()), n_days * 2 + 1, "seq")
    nth_day = partial(date_add, "start_day")
    line = build_log_line(col("seq"), col("table_name"), n_days, nth_day, date_column)
    return expanded.select("request_id", "seq", line.alias("line"))


def count_deleted_per_request(
    resolved: DataFrame, daily_deletions: DataFrame
) -> DataFrame:
    """Return `request_id`, `valid` and `n_deleted` as if requests ran sequentially in id order.

    `daily_deletions` has columns `table_name`, `day` and `n_deleted`. All requests share an end
    date, so each day is attributed to the lowest id among those that start on or before it. This
    is a running minimum over calendar days, so the window size is independent of the queue length.
    """
    request_starts = resolved.filter(is_valid()).select(
        "table_name", col("start_day").alias("day"), "request_id"
    )
    per_day = (
        request_starts.unionByName(daily_deletions, allowMissingColumns=True)
        .groupBy("table_name", "day")
        .agg(
            F.min("request_id").alias("first_request"),
            F.sum("n_deleted").alias("n_deleted"),
        )
    )
    min_request_id = F.min("first_request").over(
        Window.partitionBy("table_name").orderBy("day")
    )
    per_request = (
        per_day.select(min_request_id.alias("request_id"), "n_deleted")
        .groupBy("request_id")
        .agg(F.sum("n_deleted").alias("n_deleted"))
    )
    return resolved.join(per_request, "request_id", "left").select(
        "request_id",
        is_valid().alias("valid"),
        coalesce("n_deleted", lit(0)).alias("n_deleted"),
    )


def _or_default(argument: Column, default: str) -> Column:
    return when(argument != "", argument).otherwise(default)


def _replicate_requests(
    requests: DataFrame, n_copies: Column, position_column: str
) -> DataFrame:
    """Replicate each request `n_copies` times (at least 1), numbered from 1 in `position_column`.

    A small queue explodes into many rows, and one early start date alone can produce a million.
    To avoid skew, repartition by blocks of positions rather than by whole requests.
    """
    block_start = col("block")
    blocks = requests.withColumn(
        "block", explode(sequence(lit(1), n_copies, lit(_POSITIONS_PER_BLOCK)))
    )
    n_partitions = requests.sparkSession.sparkContext.defaultParallelism
    positions = sequence(
        block_start, least(block_start + _POSITIONS_PER_BLOCK - 1, n_copies)
    )
    repartitioned = blocks.repartition(n_partitions, "request_id", block_start)
    return repartitioned.withColumn(position_column, explode(positions))
