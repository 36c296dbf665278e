"""Purge metrics: rows that would be deleted, were deleted or cannot be matched.

Rows are pre-aggregated per day before any shuffle, so a skewed day costs no more than any other.
Window functions only process one row per calendar day.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from daysweep.functions.columns import column
from daysweep.functions.dates import parse_iso_date, parse_lenient_date
from daysweep.functions.matching import calendar_day, is_expired, matched_day
from daysweep.operators.rows import deleted_rows
from daysweep.operators.spine import day_spine
from daysweep.rules import DEFAULT_COLUMN, Expiry, Match

# Each HyperLogLog sketch has 2**14 registers: at most 16 kB, for a standard error below 1%.
_SKETCH_BITS = 14


def totals(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return a single row with the total (`n_rows`) and expired (`n_expired`) row counts."""
    return df.agg(
        count("*").alias("n_rows"), count_if(is_expired(df, expiry)).alias("n_expired")
    )


def count_rows_per_day(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return `n_rows` for each calendar `day` with data. Undated rows count under a null day."""
    return df.groupBy(calendar_day(df, expiry).alias("day")).agg(
        count("*").alias("n_rows")
    )


def count_expired_per_day(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return the expired `n_rows` for each `day` that has any. Other row groups are skipped."""
    return count_rows_per_day(deleted_rows(df, expiry), expiry)


def deleted_counts(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Return `n_deleted` for every `day` in the range, with 0 for days with nothing to delete."""
    deleted = deleted_rows(df, expiry).select(
        calendar_day(df, expiry).alias("day"), lit(1).alias("n_deleted")
    )
    return _sum_per_day(deleted, expiry)


def plan_partition_changes(
    df: DataFrame, expiry: Expiry, partition_by: Sequence[str]
) -> DataFrame:
    """Plan the purge action for each partition, showing how much data would be rewritten.

    Columns: the partition columns, `n_rows`, `n_deleted`, and `action`, which is 'keep', 'drop' or
    'rewrite'. Only the retained rows of 'rewrite' partitions are copied.
    """
    n_rows = count("*")
    n_deleted = count_if(is_expired(df, expiry))
    action = (
        when(n_deleted == 0, "keep")
        .when(n_deleted == n_rows, "drop")
        .otherwise("rewrite")
    )
    return df.groupBy(*map(column, partition_by)).agg(
        n_rows.alias("n_rows"), n_deleted.alias("n_deleted"), action.alias("action")
    )


def build_daily_ledger(
    daily_deletions: DataFrame, expiry: Expiry, rows_before: int
) -> DataFrame:
    """Return `day`, `n_deleted` and `rows_after` as if the purge had run one day at a time.

    `daily_deletions` has columns `day` and `n_deleted` and may omit days with no deletions.
    """
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _sum_per_day(daily_deletions.select("day", "n_deleted"), expiry).withColumn(
        "rows_after", lit(rows_before) - F.sum("n_deleted").over(cumulative_window)
    )


def compare_match_modes(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Count rows deleted by whole-day matching but missed by exact matching, per day in the range.

    Columns: `day`, `n_exact`, `n_whole_day`, `n_left_behind`.
    """
    whole_day_expiry = replace(expiry, match=Match.DAY)
    exact_expiry = replace(expiry, match=Match.EXACT)
    match_flags = deleted_rows(df, whole_day_expiry).select(
        matched_day(df, whole_day_expiry).alias("day"),
        matched_day(df, exact_expiry).isNotNull().cast("int").alias("n_exact"),
        lit(1).alias("n_whole_day"),
    )
    return _sum_per_day(match_flags, expiry).withColumn(
        "n_left_behind", col("n_whole_day") - col("n_exact")
    )


def find_unmatched_date_strings(
    df: DataFrame, date_column: str = DEFAULT_COLUMN
) -> DataFrame:
    """Return the values of a string column, including null, that exact matching can never delete.

    Columns: the value, `named_day` (the day on which a whole-day purge would delete it, if any)
    and `n_rows`.
    """
    date_string = column(date_column)
    # Parse each distinct string once. A filter on the string alone would be pushed down below the
    # aggregation and evaluated for every row.
    n_unmatched = when(parse_iso_date(date_string).isNull(), count("*")).alias("n_rows")
    value_counts = df.groupBy(date_string).agg(
        parse_lenient_date(date_string).alias("named_day"), n_unmatched
    )
    return value_counts.filter(col("n_rows") > 0)


def estimate_monthly_impact(
    df: DataFrame, expiry: Expiry, distinct: Mapping[str, str]
) -> DataFrame:
    """Return `month_start`, `n_rows` and approximate distinct counts of expired rows per month.

    `distinct` maps each output column name to an integer or string source column. An extra row with
    a null month holds the total for the range. It is merged from the monthly sketches, so the table
    is scanned once and only sketches are shuffled.
    """
    month = trunc(calendar_day(df, expiry), "month").alias("month_start")
    sketches = [
        hll_sketch_agg(column(source), _SKETCH_BITS).alias(name)
        for name, source in distinct.items()
    ]
    monthly = (
        deleted_rows(df, expiry)
        .groupBy(month)
        .agg(count("*").alias("n_rows"), *sketches)
    )
    total_key = lit(None).cast("date")
    monthly_with_total = monthly.withColumn(
        "month_start", explode(array("month_start", total_key))
    )
    empty_total = df.sparkSession.range(1, numPartitions=1).select(
        total_key.alias("month_start"), lit(0).alias("n_rows")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct
    ]
    return (
        monthly_with_total.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _sum_per_day(df: DataFrame, expiry: Expiry) -> DataFrame:
    """Sum all other columns by `day`, filling gaps with a union of zeros to avoid an outer join."""
    value_columns = [name for name in df.columns if name != "day"]
    zeros = day_spine(df.sparkSession, expiry).withColumns(
        {name: lit(0) for name in value_columns}
    )
    sums = [F.sum(name).alias(name) for name in value_columns]
    return df.unionByName(zeros).groupBy("day").agg(*sums)
