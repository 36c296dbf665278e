"""Read-only dry runs that show which rows a purge would retain, delete or fail to match."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from daysweep.operators.counts import (
    deleted_counts,
    compare_match_modes,
    plan_partition_changes,
    estimate_monthly_impact,
    find_unmatched_date_strings,
)
from daysweep.operators.rows import delete_day, deleted_rows, surviving_rows
from daysweep.plans import sql
from daysweep.rules import DEFAULT_START, DEFAULT_TABLE, STANDARD_POLICY, Expiry, Match
from daysweep.sources.datasets import read_dataset

EXACT = STANDARD_POLICY.expiry
WHOLE_DAY_EXPIRY = replace(EXACT, match=Match.DAY)
SHIPMENTS_EXPIRY = Expiry("1996-07-11", "1997-05-01", "l_shipdate")


def delete_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily plays, excluding the first day of the default range."""
    return delete_day(read_dataset(spark, data_dir, DEFAULT_TABLE), DEFAULT_START)


PLAYS_WITHOUT_ONE_DAY_SQL = """
SELECT * FROM user_album_play_day WHERE date_time IS DISTINCT FROM DATE '2016-07-11'
"""


def preview_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the default run would delete from the daily plays table."""
    return deleted_rows(read_dataset(spark, data_dir, DEFAULT_TABLE), EXACT)


EXPIRED_PLAYS_SQL = (
    f"SELECT * FROM user_album_play_day WHERE {sql.in_range('date_time')}"
)


def surviving_timestamp_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play events retained by exact matching, which deletes only midnight timestamps."""
    return surviving_rows(read_dataset(spark, data_dir, "play_event"), EXACT)


EVENTS_WITHOUT_MIDNIGHTS_SQL = (
    f"SELECT * FROM play_event WHERE NOT {sql.in_range('date_time')}"
)


def surviving_timestamp_whole_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play events retained by whole-day matching."""
    return surviving_rows(read_dataset(spark, data_dir, "play_event"), WHOLE_DAY_EXPIRY)


EVENTS_WITHOUT_DAYS_SQL = f"""
SELECT * FROM play_event WHERE NOT {sql.in_range("CAST(date_time AS DATE)")}
"""


def surviving_instant_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases retained by exact matching, which deletes only those at Berlin midnight."""
    return surviving_rows(read_dataset(spark, data_dir, "album_purchase"), EXACT)


PURCHASES_WITHOUT_MIDNIGHTS_SQL = f"""
SELECT * FROM album_purchase WHERE NOT {sql.in_range(sql.BERLIN_TIME)}
"""


def surviving_instant_whole_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases retained by whole-day matching in Berlin time, accounting for DST."""
    return surviving_rows(
        read_dataset(spark, data_dir, "album_purchase"), WHOLE_DAY_EXPIRY
    )


PURCHASES_WITHOUT_DAYS_SQL = f"""
SELECT * FROM album_purchase WHERE NOT {sql.in_range(f"CAST({sql.BERLIN_TIME} AS DATE)")}
"""


def surviving_text_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches retained by exact matching, which deletes only YYYY-MM-DD date strings."""
    return surviving_rows(read_dataset(spark, data_dir, "album_search_day"), EXACT)


SEARCHES_WITHOUT_EXACT_DAYS_SQL = f"""
SELECT * FROM album_search_day
WHERE NOT EXISTS (SELECT 1 FROM ({sql.days()}) WHERE strftime(day, '%Y-%m-%d') = date_time)
"""


def surviving_text_whole_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches, excluding those whose date string leniently parses to a day in range."""
    return surviving_rows(
        read_dataset(spark, data_dir, "album_search_day"), WHOLE_DAY_EXPIRY
    )


SEARCHES_WITHOUT_PARSED_DAYS_SQL = f"""
SELECT * FROM album_search_day WHERE NOT {sql.in_range(sql.parse_day_lenient("date_time"))}
"""


def deleted_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items that would be deleted per day, including days with no rows."""
    return deleted_counts(read_dataset(spark, data_dir, "lineitem"), SHIPMENTS_EXPIRY)


SHIPMENTS_PER_DAY_SQL = f"""
SELECT day, count(l_shipdate) AS n_deleted
FROM ({sql.days("1996-07-11", "1997-05-01")}) LEFT JOIN lineitem ON l_shipdate = day
GROUP BY day
"""


def events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play events with a `month_start` column for monthly partitioning."""
    month_start = trunc(col(EXACT.column).cast("date"), "month")
    return read_dataset(spark, data_dir, "play_event").withColumn(
        "month_start", month_start
    )


def preview_partition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly play event partitions a whole-day purge would keep, drop or rewrite."""
    return plan_partition_changes(
        events_by_month(spark, data_dir), WHOLE_DAY_EXPIRY, ["month_start"]
    )


MONTH_CHANGES_SQL = f"""
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month_start, count(*) AS n_rows,
       count(*) FILTER (expired) AS n_deleted,
       CASE WHEN bool_and(expired) THEN 'drop' WHEN bool_or(expired) THEN 'rewrite'
            ELSE 'keep' END AS action
FROM (SELECT date_time, {sql.in_range("CAST(date_time AS DATE)")} AS expired FROM play_event)
GROUP BY month_start
"""


def preview_match_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that whole-day matching deletes but exact matching misses, per table and day."""
    diff_dfs = [
        compare_match_modes(read_dataset(spark, data_dir, table), EXACT).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("play_event", "album_purchase", "album_search_day")
    ]
    return reduce(DataFrame.unionByName, diff_dfs)


MATCH_MODE_DIFF_SQL = f"""
WITH dated AS (
    SELECT 'play_event' AS table_name, CAST(date_time AS DATE) AS day,
           date_time = CAST(date_time AS DATE) AS exact
    FROM play_event
    UNION ALL
    SELECT 'album_purchase', CAST({sql.BERLIN_TIME} AS DATE),
           {sql.BERLIN_TIME} = CAST({sql.BERLIN_TIME} AS DATE)
    FROM album_purchase
    UNION ALL
    SELECT 'album_search_day', {sql.parse_day_lenient("date_time")}, {sql.parse_iso_day("date_time")} IS NOT NULL
    FROM album_search_day
), cells AS (
    SELECT unnest(['play_event', 'album_purchase', 'album_search_day']) AS table_name, day
    FROM ({sql.days()})
)
SELECT table_name, day, count(*) FILTER (exact) AS n_exact, count(exact) AS n_whole_day,
       count(*) FILTER (NOT exact) AS n_left_behind
FROM cells LEFT JOIN dated USING (table_name, day)
GROUP BY table_name, day
"""


def preview_unmatched_date_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search date strings that can never match exactly, with their parsed date, if any."""
    return find_unmatched_date_strings(
        read_dataset(spark, data_dir, "album_search_day")
    )


UNMATCHED_DATE_STRINGS_SQL = f"""
SELECT date_time, {sql.parse_day_lenient("date_time")} AS named_day, count(*) AS n_rows
FROM album_search_day
WHERE {sql.parse_iso_day("date_time")} IS NULL
GROUP BY date_time
"""


def estimate_purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and albums affected by the default run, monthly and overall."""
    return estimate_monthly_impact(
        read_dataset(spark, data_dir, DEFAULT_TABLE),
        EXACT,
        distinct={"approx_users": "user_id", "approx_albums": "album_id"},
    )


EXACT_IMPACT_SQL = f"""
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month_start, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT album_id) AS n_albums
FROM ({EXPIRED_PLAYS_SQL})
GROUP BY ROLLUP (month_start)
"""
