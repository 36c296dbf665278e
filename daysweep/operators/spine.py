"""Build the date spine and progress log for a purge run."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_from_unix_date, get, lit

from daysweep.functions.dates import day_literal, epoch_day
from daysweep.functions.log_lines import build_log_line
from daysweep.rules import Expiry, check_table_name


def day_spine(spark: SparkSession, expiry: Expiry) -> DataFrame:
    """Return one row per expired `day` in ascending order, or no rows for an empty range."""
    indexes_df = spark.range(expiry.n_days, numPartitions=1)
    return indexes_df.select(_nth_day(expiry, col("id").cast("int")).alias("day"))


def delete_log(
    spark: SparkSession, table: str, expiry: Expiry, step: Expiry | None = None
) -> DataFrame:
    """Build a run's log as `seq`, `line`: two lines per day, followed by a closing line.

    If `step` is given, return only that step's lines. The last step includes the closing line.
    The line count is bounded by the number of calendar days, so the log is written as one file.
    """
    step = step or expiry
    first_seq = 2 * expiry.until(step.start).n_days + 1
    n_lines = 2 * step.n_days + (1 if step.end == expiry.end else 0)
    seq = col("id")
    table_name = lit(check_table_name(table))
    line = build_log_line(
        seq, table_name, lit(expiry.n_days), partial(_nth_day, expiry), expiry.column
    )
    seq_df = spark.range(first_seq, first_seq + n_lines, numPartitions=1)
    return seq_df.select(seq.alias("seq"), line.alias("line"))


def _nth_day(expiry: Expiry, index: Column) -> Column:
    if expiry.only:
        return date_from_unix_date(get(lit(list(map(epoch_day, expiry.days()))), index))
    return date_add(day_literal(expiry.start), index)
