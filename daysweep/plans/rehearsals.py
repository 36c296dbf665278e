"""Run purge jobs on sandbox copies and read the results back from storage.

Use these rehearsals to verify a job's output before running it on production tables.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daysweep.functions.dates import day_literal
from daysweep.functions.matching import month_overlaps_range
from daysweep.jobs.batch import apply_requests, purge_tables
from daysweep.jobs.folders import purge_exports, purge_folder
from daysweep.jobs.purge import (
    purge,
    purge_older_than,
    purge_table,
    purge_with_ledger,
    repair_finished_days,
    resume_purge,
)
from daysweep.jobs.reclaim import reclaim_storage
from daysweep.jobs.run import Run
from daysweep.jobs.sandbox import Sandbox
from daysweep.operators.counts import count_rows_per_day
from daysweep.operators.exports import PLAY_DAY_FIELDS
from daysweep.plans import sql
from daysweep.plans.previews import (
    EXACT,
    SHIPMENTS_EXPIRY,
    WHOLE_DAY_EXPIRY,
    events_by_month,
)
from daysweep.rules import DEFAULT_COLUMN, DEFAULT_TABLE, STANDARD_POLICY, Expiry, Match
from daysweep.session import batched_listing
from daysweep.sources.datasets import dataset_path, read_dataset
from daysweep.sources.log import append_log
from daysweep.sources.storage import Storage


def create_sandbox(spark: SparkSession, data_dir: str, *tables: str) -> Sandbox:
    """Create a sandbox with unpartitioned copies of the given tables."""
    run = Sandbox(spark)
    run.store_all({table: read_dataset(spark, data_dir, table) for table in tables})
    return run


def vacuum_and_read(run: Sandbox, table: str) -> DataFrame:
    """Read a purged table, first vacuuming old versions because the sandbox outlives the query."""
    reclaim_storage(run, table)
    return run.read(table)


def count_plays_per_day(plays_df: DataFrame) -> DataFrame:
    """Count daily play rows per date as `date_time`, `n_rows`, including null dates."""
    return count_rows_per_day(plays_df, EXACT).withColumnRenamed("day", DEFAULT_COLUMN)


def purge_default_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge with default arguments and return the remaining daily plays."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    purge(run)
    return vacuum_and_read(run, DEFAULT_TABLE)


PLAYS_AFTER_STANDARD_RUN_SQL = sql.SURVIVING_PLAYS


def purge_from_start_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge from 2017-01-01 with an empty table argument and return the remaining daily plays."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    purge(run, start="2017-01-01", table="")
    return vacuum_and_read(run, DEFAULT_TABLE)


PLAYS_AFTER_LATER_START_SQL = f"""
SELECT * FROM user_album_play_day WHERE NOT {sql.in_range("date_time", start="2017-01-01")}
"""


def purge_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge only one of two tables and return daily row counts for both."""
    tables = (DEFAULT_TABLE, "play_event")
    run = create_sandbox(spark, data_dir, *tables)
    purge(run, start="2016-10-01", table="play_event")
    count_dfs = [
        count_rows_per_day(vacuum_and_read(run, table), EXACT).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, count_dfs)


ROWS_PER_TABLE_AND_DAY_SQL = f"""
SELECT 'user_album_play_day' AS table_name, date_time AS day, count(*) AS n_rows
FROM user_album_play_day GROUP BY day
UNION ALL
SELECT 'play_event', CAST(date_time AS DATE) AS day, count(*)
FROM play_event WHERE NOT {sql.in_range("date_time", start="2016-10-01")} GROUP BY day
"""


def purge_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default purge and return the deleted and remaining row counts for each day."""
    with create_sandbox(spark, data_dir, DEFAULT_TABLE) as run:
        return purge_with_ledger(run, DEFAULT_TABLE, EXACT)


DAILY_LEDGER_SQL = sql.daily_ledger("user_album_play_day", "date_time")


def purge_day_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge daily plays partitioned by day and summarize the remaining partitions."""
    # Extreme values of mixed sign could overflow a bigint partial sum even if the total fits.
    total_seconds = F.sum(col("play_seconds").cast("decimal(20)")).cast("bigint")
    with Sandbox(spark) as run, batched_listing(spark):
        run.store(
            DEFAULT_TABLE,
            read_dataset(spark, data_dir, DEFAULT_TABLE),
            [DEFAULT_COLUMN],
        )
        purge(run)
        daily_agg_df = (
            run.read(DEFAULT_TABLE)
            .groupBy(DEFAULT_COLUMN)
            .agg(count("*"), total_seconds)
        )
        summary_df = daily_agg_df.toDF(DEFAULT_COLUMN, "n_rows", "total_seconds")
        return spark.createDataFrame(summary_df.toArrow())


DAY_PARTITIONS_SQL = f"""
SELECT date_time, count(*) AS n_rows, CAST(sum(play_seconds) AS BIGINT) AS total_seconds
FROM ({sql.SURVIVING_PLAYS}) GROUP BY date_time
"""


def purge_month_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge play events partitioned by month and summarize the remaining partitions.

    Nine fully expired partitions are dropped. July 2016 is partially expired and is rewritten.
    """
    run = Sandbox(spark)
    run.store("play_event", events_by_month(spark, data_dir), ["month_start"])
    purge_table(
        run,
        "play_event",
        WHOLE_DAY_EXPIRY,
        scope=month_overlaps_range("month_start", WHOLE_DAY_EXPIRY),
    )
    return (
        vacuum_and_read(run, "play_event")
        .groupBy("month_start")
        .agg(
            count("*").alias("n_rows"),
            F.min(DEFAULT_COLUMN).alias("first_time"),
            F.max(DEFAULT_COLUMN).alias("last_time"),
        )
    )


MONTH_PARTITIONS_SQL = f"""
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month_start, count(*) AS n_rows,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM play_event WHERE NOT {sql.in_range("CAST(date_time AS DATE)")}
GROUP BY month_start
"""


def purge_resume_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a purge from the first gap in the existing logs and return daily row counts."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    append_log(read_dataset(spark, data_dir, "purge_log"), run.log_path)
    result = resume_purge(run, DEFAULT_TABLE, EXACT)
    remaining_counts_df = count_plays_per_day(vacuum_and_read(run, DEFAULT_TABLE))
    return remaining_counts_df.withColumn(
        "resume_day", day_literal(result.expiry.start)
    )


ROWS_AFTER_RESUMING_SQL = f"""
WITH reported AS (SELECT day FROM ({sql.FINISH_LINES}) WHERE table_name = 'user_album_play_day'),
resume AS (
    SELECT coalesce(min(day + 1), DATE '2016-07-11') AS resume_day
    FROM reported WHERE day + 1 NOT IN (SELECT day FROM reported)
)
SELECT date_time, count(*) AS n_rows, (SELECT resume_day FROM resume) AS resume_day
FROM user_album_play_day
WHERE (date_time >= (SELECT resume_day FROM resume) AND date_time < DATE '2017-05-01') IS NOT TRUE
GROUP BY date_time
"""


def purge_audited_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-purge days logged as finished that still have rows, and return daily row counts."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    append_log(read_dataset(spark, data_dir, "purge_log"), run.log_path)
    repair_finished_days(run, DEFAULT_TABLE, EXACT)
    return count_plays_per_day(vacuum_and_read(run, DEFAULT_TABLE))


ROWS_AFTER_REPAIR_SQL = f"""
SELECT date_time, count(*) AS n_rows FROM user_album_play_day
WHERE NOT EXISTS (SELECT 1 FROM ({sql.FINISH_LINES})
                  WHERE table_name = 'user_album_play_day'
                    AND day = date_time AND day < DATE '2017-05-01')
GROUP BY date_time
"""


def purge_rolling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention relative to the latest load and return the remaining daily plays."""
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    purge_older_than(run, DEFAULT_TABLE, keep_days=90)
    return vacuum_and_read(run, DEFAULT_TABLE)


RECENT_PLAYS_SQL = """
SELECT * FROM user_album_play_day
WHERE (date_time < (SELECT CAST(max(loaded_at) AS DATE) - 90 FROM user_album_play_day)) IS NOT TRUE
"""


def purge_and_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge twice, vacuum old versions, and count rows per day across all remaining files.

    Each purge is a separate run. The sandbox uses their records to find the versions to remove.
    """
    run = create_sandbox(spark, data_dir, DEFAULT_TABLE)
    for start in ("2017-01-01", None):
        purge(Run(spark, run.log_path, run.database), start)
    reclaim_storage(run, DEFAULT_TABLE)
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        run.tables_folder
    )
    return count_plays_per_day(all_files_df)


SURVIVORS_PER_DAY_SQL = f"""
SELECT date_time, count(*) AS n_rows FROM ({sql.SURVIVING_PLAYS}) GROUP BY date_time
"""


def purge_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply queued requests to the four listening history tables; count deletions per request."""
    with create_sandbox(spark, data_dir, *STANDARD_POLICY.tables) as run:
        return apply_requests(run, read_dataset(spark, data_dir, "purge_request"))


DELETED_PER_REQUEST_SQL = f"""
WITH dated AS (
    SELECT 'user_album_play_day' AS table_name, CAST(date_time AS TIMESTAMP) AS moment
    FROM user_album_play_day
    UNION ALL SELECT 'play_event', date_time FROM play_event
    UNION ALL SELECT 'album_purchase', {sql.BERLIN_TIME} FROM album_purchase
    UNION ALL SELECT 'album_search_day', {sql.parse_iso_day("date_time")} FROM album_search_day
), per_day AS (
    SELECT table_name, moment, count(*) AS n FROM dated
    WHERE moment = CAST(moment AS DATE) AND moment < DATE '2017-05-01'
    GROUP BY table_name, moment
), turns AS (
    SELECT *, min(start_day) OVER (PARTITION BY table_name ORDER BY request_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gone_from
    FROM ({sql.VALID_REQUESTS})
)
SELECT request_id, turns.table_name IS NOT NULL AS valid,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_day
        WHERE per_day.table_name = turns.table_name AND moment >= start_day
          AND (gone_from IS NULL OR moment < gone_from)) AS n_deleted
FROM purge_request LEFT JOIN turns USING (request_id)
"""


def purge_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge five tables in one run, each with its own expiry rule, and reconcile row counts."""
    expiry_by_table = {
        DEFAULT_TABLE: EXACT,
        "play_event": WHOLE_DAY_EXPIRY,
        "album_purchase": WHOLE_DAY_EXPIRY,
        "orders": Expiry("1996-07-11", "1997-05-01", "o_orderdate"),
        "events": Expiry("2024-01-10", "2024-01-20", "ts", Match.DAY),
    }
    with create_sandbox(spark, data_dir, *expiry_by_table) as run:
        return purge_tables(run, expiry_by_table)


RECONCILED_TABLES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (expired) AS n_deleted,
       count(*) FILTER (NOT expired) AS rows_after, count(*) FILTER (day IS NULL) AS n_undated
FROM (SELECT day, {sql.in_range("dated.day", *day_range)} AS expired
      FROM (SELECT {day_expr} AS day FROM {table}) AS dated)
"""
    for table, day_expr, day_range in (
        ("user_album_play_day", "date_time", ()),
        ("play_event", "CAST(date_time AS DATE)", ()),
        ("album_purchase", f"CAST({sql.BERLIN_TIME} AS DATE)", ()),
        ("orders", "o_orderdate", ("1996-07-11", "1997-05-01")),
        ("events", "CAST(ts AS DATE)", ("2024-01-10", "2024-01-20")),
    )
)


def purge_shipments_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the line item files by path, write retained rows to a new folder, and return them."""
    output_path = f"{Storage(spark).scratch_folder()}/lineitem"
    purge_folder(
        spark, dataset_path(data_dir, "lineitem"), output_path, SHIPMENTS_EXPIRY
    )
    return spark.read.parquet(output_path)


SURVIVING_SHIPMENTS_SQL = f"""
SELECT * FROM lineitem WHERE NOT {sql.in_range("l_shipdate", "1996-07-11", "1997-05-01")}
"""


def purge_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge raw exports, parsing retained lines into typed rows and quarantining malformed ones."""
    output_path = f"{Storage(spark).scratch_folder()}/exports"
    purge_exports(read_dataset(spark, data_dir, "play_day_export"), output_path, EXACT)
    return spark.read.parquet(output_path).select(
        "file_id", "line_no", "status", *PLAY_DAY_FIELDS
    )


CLASSIFIED_EXPORT_LINES_SQL = f"""
WITH split AS (SELECT file_id, line_no, string_split(line, chr(9)) AS f FROM play_day_export),
judged AS (
    SELECT *, {sql.parse_iso_day("f[3]")} AS day,
           len(f) = 5 AND (f[3] = 'NULL' OR day IS NOT NULL)
           AND list_bool_and([regexp_full_match(x, 'NULL|-?[0-9]{{1,18}}')
                              FOR x IN [f[1], f[2], f[4], f[5]]]) AS readable
    FROM split
)
SELECT file_id, line_no, 'kept' AS status, try_cast(f[1] AS BIGINT) AS user_id,
       try_cast(f[2] AS BIGINT) AS album_id, day AS date_time,
       try_cast(f[4] AS BIGINT) AS play_count, try_cast(f[5] AS BIGINT) AS play_seconds
FROM judged WHERE readable AND NOT {sql.in_range("judged.day")}
UNION ALL
SELECT file_id, line_no, 'quarantined', NULL, NULL, NULL, NULL, NULL FROM judged WHERE NOT readable
"""
