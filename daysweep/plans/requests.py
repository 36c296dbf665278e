"""Validate and preview queued purge requests without deleting any data."""

from pyspark.sql import DataFrame, SparkSession

from daysweep.operators.requests import (
    expand_request_days,
    build_request_logs,
    resolve_requests,
)
from daysweep.plans import sql
from daysweep.rules import DEFAULT_COLUMN
from daysweep.sources.datasets import read_dataset


def resolve_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied and a validation status."""
    return resolve_requests(read_dataset(spark, data_dir, "purge_request"))


REQUEST_STATUS_SQL = f"""
SELECT request_id, start_day, table_name,
       CASE WHEN start_day IS NULL THEN 'bad_start'
            WHEN table_name IS NULL THEN 'bad_table'
            WHEN start_day >= DATE '2017-05-01' THEN 'nothing_to_do'
            ELSE 'ready' END AS status,
       CAST(CASE status WHEN 'ready' THEN DATE '2017-05-01' - start_day
                        WHEN 'nothing_to_do' THEN 0 END AS INTEGER) AS n_days
FROM ({sql.RESOLVED_REQUESTS})
"""


def request_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid request into one row per day to purge, numbered in processing order."""
    return expand_request_days(resolve_run_arguments(spark, data_dir))


REQUEST_DAYS_SQL = f"""
SELECT request_id, table_name, day,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY day) AS INTEGER) AS day_no
FROM (SELECT request_id, table_name,
             CAST(unnest(range(start_day, DATE '2017-05-01', INTERVAL 1 DAY)) AS DATE) AS day
      FROM ({sql.VALID_REQUESTS}))
"""


def progress_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that each valid request would write."""
    return build_request_logs(resolve_run_arguments(spark, data_dir), DEFAULT_COLUMN)


REQUEST_LOGS_SQL = f"""
WITH runs AS (SELECT request_id AS run_id, table_name, start_day FROM ({sql.VALID_REQUESTS}))
SELECT run_id AS request_id, seq, line FROM ({sql.log_lines("runs")})
"""
