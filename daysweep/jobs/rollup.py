"""Aggregate purged rows into monthly totals, so that reports still work without the detail rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from daysweep.errors import InvalidArgument
from daysweep.functions.columns import column, resolve_field
from daysweep.functions.matching import calendar_day, month_overlaps_range
from daysweep.jobs.delivery import replace_contents
from daysweep.jobs.run import Run
from daysweep.rules import Expiry

MONTH = "month_start"
N_ROWS = "n_rows"


@dataclass(frozen=True)
class MonthlyTotals:
    """A purge `keeper` that stores `n_rows` and the `totals`, grouped by month and `keys`.

    `totals` maps each output column to the source column that it sums. New totals are appended and
    then merged with the existing ones, which rewrites only the months in the purged range.
    """

    table: str
    keys: Sequence[str]
    totals: Mapping[str, str]

    def contents(self, expired_df: DataFrame, expiry: Expiry) -> DataFrame:
        """Compute monthly totals of the expired rows, using partial aggregation before any shuffle."""
        month = trunc(calendar_day(expired_df, expiry), "month").alias(MONTH)
        sum_exprs = (
            _build_sum_expr(expired_df, source).alias(name)
            for name, source in self.totals.items()
        )
        grouped = expired_df.groupBy(*map(column, self.keys), month)
        return grouped.agg(count("*").alias(N_ROWS), *sum_exprs)

    def accounts_for(self, summary_df: DataFrame, expiry: Expiry) -> int:
        """Return the number of source rows aggregated in the months overlapping the expiry range."""
        return (
            summary_df.filter(month_overlaps_range(MONTH, expiry))
            .agg(F.sum(N_ROWS))
            .first()[0]
            or 0
        )

    def tidy(self, run: Run, expiry: Expiry) -> None:
        """Merge summary rows that have the same month and keys."""
        summary_table = run.table(self.table)
        summary_df = summary_table.read().filter(month_overlaps_range(MONTH, expiry))
        grouped = summary_df.groupBy(*map(column, self.keys), MONTH)
        if not grouped.count().filter(col("count") > 1).isEmpty():
            sum_exprs = (
                F.sum(column(name)).alias(name) for name in (N_ROWS, *self.totals)
            )
            replace_contents(run, summary_table, grouped.agg(*sum_exprs))


def rolling_up(
    run: Run,
    table: str,
    summary_name: str,
    expiry: Expiry,
    keys: Sequence[str],
    totals: Mapping[str, str],
) -> MonthlyTotals:
    """Return a `keeper` for any purge of the table, creating an empty summary table if needed."""
    source_df = run.read(table)
    column_names = [
        *(resolve_field(source_df, key).name for key in keys),
        MONTH,
        N_ROWS,
        *totals,
    ]
    if len(set(map(str.lower, column_names))) < len(column_names):
        raise InvalidArgument(f"a summary cannot have the columns {column_names}")
    rollup = MonthlyTotals(summary_name, tuple(keys), dict(totals))
    schema = rollup.contents(source_df, expiry).schema
    summary_table = run.ensure_table(summary_name, schema, [MONTH])
    summary_table.check_columns(schema)
    if summary_table.partition_columns != (MONTH,):
        raise InvalidArgument(
            f"{summary_table.name} must be partitioned by {MONTH} alone"
        )
    return replace(rollup, table=summary_table.name)


def _build_sum_expr(df: DataFrame, column_name: str) -> Column:
    """Sum a numeric column, widening integers and decimals to precision 38 to avoid overflow."""
    data_type = resolve_field(df, column_name).dataType
    if not isinstance(data_type, NumericType):
        raise InvalidArgument(
            f"column {column_name!r} is {data_type.simpleString()}, which has no total"
        )
    if isinstance(data_type, (IntegralType, DecimalType)):
        data_type = DecimalType(
            38, data_type.scale if isinstance(data_type, DecimalType) else 0
        )
    return F.sum(column(column_name).cast(data_type))
