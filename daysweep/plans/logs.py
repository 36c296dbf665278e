"""Queries that analyze earlier purge logs and audit them against the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daysweep.jobs.sandbox import Sandbox
from daysweep.operators.logs import (
    audit_finished,
    find_finished_ranges,
    parse_log,
    find_resume_days,
    find_interrupted_days,
)
from daysweep.plans import sql
from daysweep.rules import DEFAULT_END, DEFAULT_START, DEFAULT_TABLE, Expiry
from daysweep.sources.datasets import read_dataset
from daysweep.sources.log import append_log, write_text_log
from daysweep.sources.storage import Storage
from daysweep.sources.text import read_lines


def parse_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into a typed record. Unparseable lines get kind 'other'."""
    return parse_log(read_dataset(spark, data_dir, "purge_log"))


PARSED_LOG_SQL = sql.PARSED_LOG


def log_finished_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's contiguous date ranges logged as deleted, to help identify gaps."""
    return find_finished_ranges(read_dataset(spark, data_dir, "purge_log"))


FINISHED_RANGES_SQL = f"""
WITH reported AS (SELECT DISTINCT table_name, day FROM ({sql.FINISH_LINES})),
following AS (SELECT table_name, day + 1 AS day FROM reported),
starts AS (SELECT * FROM reported EXCEPT SELECT * FROM following),
ends AS (SELECT * FROM following EXCEPT SELECT * FROM reported)
SELECT starts.table_name, starts.day AS start_day, min(ends.day) AS end_day,
       CAST(min(ends.day) - starts.day AS INTEGER) AS n_days
FROM starts JOIN ends ON starts.table_name = ends.table_name AND starts.day < ends.day
GROUP BY starts.table_name, starts.day
"""


def log_resume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume date and remaining day counts for each table in the logs."""
    return find_resume_days(read_dataset(spark, data_dir, "purge_log"), Expiry())


RESUME_DAYS_SQL = f"""
WITH reported AS (SELECT DISTINCT table_name, day FROM ({sql.FINISH_LINES})),
gaps AS (SELECT table_name, day + 1 AS day FROM reported EXCEPT SELECT * FROM reported),
resume AS (SELECT table_name, min(day) AS resume_day FROM gaps GROUP BY table_name)
SELECT table_name, resume_day,
       CAST(greatest(DATE '2017-05-01' - resume_day, 0) AS INTEGER) AS days_to_go,
       CAST(days_to_go - count(*) FILTER (day > resume_day AND day < DATE '2017-05-01') AS INTEGER)
           AS n_unreported
FROM resume JOIN reported USING (table_name)
GROUP BY table_name, resume_day
"""


def log_interrupted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interrupted days and whether each was later completed in the same log."""
    return find_interrupted_days(read_dataset(spark, data_dir, "purge_log"))


INTERRUPTED_DAYS_SQL = f"""
SELECT log_id, table_name, day,
       count(*) FILTER (kind = 'start') AS n_started,
       count(*) FILTER (kind = 'finish') AS n_finished,
       max(line_no) FILTER (kind = 'start') AS last_start_line,
       arg_max(kind, line_no) = 'finish' AS recovered
FROM ({sql.PARSED_LOG})
WHERE kind IN ('start', 'finish')
GROUP BY log_id, table_name, day
HAVING n_started > n_finished
"""


def audit_finished_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining in the daily plays table for each day logged as finished."""
    log_df = read_dataset(spark, data_dir, "purge_log")
    plays_df = read_dataset(spark, data_dir, DEFAULT_TABLE)
    return audit_finished(log_df, plays_df, DEFAULT_TABLE, Expiry())


ROWS_ON_FINISHED_DAYS_SQL = f"""
SELECT day, count(*) AS n_finish_lines,
       (SELECT count(*) FROM user_album_play_day WHERE date_time = day) AS rows_left
FROM ({sql.FINISH_LINES})
WHERE table_name = 'user_album_play_day'
GROUP BY day
"""


def append_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a sandbox log with the existing logs, append three runs, and return all lines.

    The first two runs both cover the default range; the third has an empty range.
    """
    run = Sandbox(spark)
    append_log(read_dataset(spark, data_dir, "purge_log"), run.log_path)
    for start in (DEFAULT_START, DEFAULT_START, DEFAULT_END):
        run.log_days(DEFAULT_TABLE, Expiry(start))
    return run.log().select(col("line_no").alias("seq"), "line")


EXTENDED_LOG_SQL = f"""
WITH runs AS (
    SELECT run_id, 'user_album_play_day' AS table_name, start_day
    FROM (VALUES (1, DATE '2016-07-11'), (2, DATE '2016-07-11'), (3, DATE '2017-05-01'))
         AS starts(run_id, start_day)
)
SELECT line_no AS seq, line FROM purge_log
UNION ALL
SELECT seq, line FROM ({sql.log_lines("runs")})
"""


def export_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs as concatenated plain text and read it back as `line_no`, `line`."""
    output_path = f"{Storage(spark).scratch_folder()}/text"
    write_text_log(read_dataset(spark, data_dir, "purge_log"), output_path)
    return read_lines(spark, output_path, as_one_text=True).select("line_no", "line")


CONCATENATED_LOG_SQL = r"""
SELECT row_number() OVER (ORDER BY log_id, line_no) AS line_no, replace(line, chr(10), '\n') AS line
FROM purge_log
"""
