"""Parse and analyze progress logs with columns `log_id`, `line_no` and `line`.

Runs can stop, restart and interleave, and lines can be truncated or edited by hand, so only lines
that fully match the expected format are counted. Lines are pre-aggregated per day before the
shuffle, so neither a very large log nor a frequently purged table ends up in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    unix_date,
    when,
)

from daysweep.functions.dates import day_literal
from daysweep.functions.log_lines import (
    CLOSING_LINE,
    FINISH_LINE,
    START_LINE,
    parse_log_line,
)
from daysweep.operators.counts import count_rows_per_day
from daysweep.rules import DEFAULT_COLUMN, Expiry

# One bit per day in a bigint, with one bit reserved for the day after the last.
_DAYS_PER_MASK = 63


def parse_log(log: DataFrame, date_column: str = DEFAULT_COLUMN) -> DataFrame:
    """Parse each line into `log_id`, `line_no`, `kind`, `table_name` and `day`.

    `kind` is 'start', 'finish', 'closing' or 'other'; only the first two have a table and a day.
    """
    line, kind = col("line"), col("kind")
    start = parse_log_line(line, START_LINE, date_column)
    finish = parse_log_line(line, FINISH_LINE, date_column)
    classified = log.withColumn(
        "kind",
        when(start.matches, "start")
        .when(finish.matches, "finish")
        .when(line == CLOSING_LINE, "closing")
        .otherwise("other"),
    )
    is_start = kind == "start"
    is_finish = kind == "finish"
    return classified.select(
        "log_id",
        "line_no",
        "kind",
        when(is_start, start.table_name)
        .when(is_finish, finish.table_name)
        .alias("table_name"),
        when(is_start, start.day).when(is_finish, finish.day).alias("day"),
    )


def get_finish_lines(
    log: DataFrame, date_column: str = DEFAULT_COLUMN, table: str | None = None
) -> DataFrame:
    """Return finish lines (`log_id`, `line_no`, `table_name`, `day`), optionally for one table."""
    finish = parse_log_line(col("line"), FINISH_LINE, date_column)
    predicate = finish.matches
    if table is not None:
        # A cheap substring check filters out other tables' lines before the regex runs.
        predicate = (
            col("line").contains(f" {table} ")
            & predicate
            & (finish.table_name == table)
        )
    return log.filter(predicate).select(
        "log_id",
        "line_no",
        finish.table_name.alias("table_name"),
        finish.day.alias("day"),
    )


def find_finished_ranges(
    log: DataFrame, date_column: str = DEFAULT_COLUMN, table: str | None = None
) -> DataFrame:
    """Return one row per contiguous range of finished days.

    Columns: `table_name`, `start_day`, `end_day` (exclusive), `n_days`. The window only processes
    range boundaries, which alternate between start and end when sorted within a table.
    """
    table_window = Window.partitionBy("table_name").orderBy("edge")
    return (
        _find_range_boundaries(get_finish_lines(log, date_column, table))
        .withColumn("end_day", lead("edge").over(table_window))
        .withColumn("is_start", row_number().over(table_window) % 2 == 1)
        .filter("is_start")
        .select(
            "table_name",
            col("edge").alias("start_day"),
            "end_day",
            datediff("end_day", "edge").alias("n_days"),
        )
    )


def find_resume_days(
    log: DataFrame, expiry: Expiry, table: str | None = None
) -> DataFrame:
    """Find the day to resume the purge from for each logged table, or only for `table`.

    Columns: `table_name`; `resume_day`, the first unreported day after the earliest reported one,
    even if later days are also reported; `days_to_go`, the days from there to the end of the range;
    and `n_unreported`, how many of those days are not reported in any log.
    """
    end = day_literal(expiry.end)
    reported_before_end = datediff(least("end_day", end), least("start_day", end))
    days_before_end = datediff(end, least(F.min("start_day"), end))
    return (
        find_finished_ranges(log, expiry.column, table)
        .groupBy("table_name")
        .agg(
            F.min("end_day").alias("resume_day"),
            greatest(datediff(end, F.min("end_day")), lit(0)).alias("days_to_go"),
            (days_before_end - F.sum(reported_before_end))
            .cast("int")
            .alias("n_unreported"),
        )
    )


def find_interrupted_days(
    log: DataFrame, date_column: str = DEFAULT_COLUMN
) -> DataFrame:
    """Return the days that have more start lines than finish lines within a log.

    Columns: `log_id`, `table_name`, `day`, `n_started`, `n_finished`, `last_start_line`, and
    `recovered`, which is true if a finish line follows the last start.
    """
    is_start = col("kind") == "start"
    is_finish = col("kind") == "finish"
    last_start = F.max(when(is_start, col("line_no")))
    last_finish = F.max(when(is_finish, col("line_no")))
    return (
        parse_log(log, date_column)
        .groupBy("log_id", "table_name", "day")
        .agg(
            count_if(is_start).alias("n_started"),
            count_if(is_finish).alias("n_finished"),
            last_start.alias("last_start_line"),
            coalesce(last_finish > last_start, lit(False)).alias("recovered"),
        )
        .filter(col("n_started") > col("n_finished"))
    )


def audit_finished(
    log: DataFrame, table_df: DataFrame, table: str, expiry: Expiry
) -> DataFrame:
    """Return `n_finish_lines` and `rows_left` for each `day` logged as finished for the table.

    Rows can remain on a finished day because of late-arriving data, a silently failed delete, or
    values that exact matching missed. `expiry` supplies the column and time zone; its range is
    ignored. Both sides are aggregated to one row per day before the join.
    """
    finish_counts = (
        get_finish_lines(log, expiry.column, table)
        .groupBy("day")
        .agg(count("*").alias("n_finish_lines"))
    )
    return finish_counts.join(
        count_rows_per_day(table_df, expiry), "day", "left"
    ).select("day", "n_finish_lines", coalesce("n_rows", lit(0)).alias("rows_left"))


def summarize_log_progress(log: DataFrame, expiry: Expiry) -> DataFrame:
    """Summarize progress per log and table. Supports streaming and out-of-order input.

    Columns: `log_id`, `table_name`, `n_finish_lines`, `last_line_no`, `last_day` (the day reported
    on that line) and `days_to_go` (the days after it and before the end of the range).
    """
    progress = (
        get_finish_lines(log, expiry.column)
        .groupBy("log_id", "table_name")
        .agg(
            count("*").alias("n_finish_lines"),
            F.max("line_no").alias("last_line_no"),
            max_by("day", "line_no").alias("last_day"),
        )
    )
    days_remaining = datediff(day_literal(expiry.end), "last_day") - 1
    return progress.withColumn("days_to_go", greatest(days_remaining, lit(0)))


def _find_range_boundaries(finish_lines: DataFrame) -> DataFrame:
    """Return `table_name` and `edge` for the start and exclusive end of each finished range.

    Days are packed into bitmasks first to reduce the number of shuffled rows.
    """
    offset = pmod(unix_date("day"), lit(_DAYS_PER_MASK))
    masks = finish_lines.groupBy(
        "table_name", date_sub("day", offset).alias("first_day")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), offset)).alias("mask")
    )
    boundary_mask = col("mask").bitwiseXOR(shiftleft("mask", 1))
    boundary_offsets = F.filter(
        sequence(lit(0), lit(_DAYS_PER_MASK)),
        lambda bit: bit_get(boundary_mask, bit) == 1,
    )
    # A range spanning two masks yields an end and a start on the same day; drop that false boundary.
    return (
        masks.withColumn("offset", explode(boundary_offsets))
        .repartition("table_name")
        .groupBy("table_name", date_add("first_day", "offset").alias("edge"))
        .agg(count("*").alias("n_masks"))
        .filter(col("n_masks") == 1)
        .drop("n_masks")
    )
