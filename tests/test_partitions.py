"""Tests that purging a partitioned table touches only the required partitions."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, expr, lit, trunc

from daysweep import (
    Expiry,
    InvalidArgument,
    PurgeStopped,
    purge_older_than,
    purge_table,
    stop_at,
    surviving_rows,
)
from daysweep.functions.matching import month_overlaps_range
from daysweep.sources.catalog import PARTITION_NAME, CatalogTable
from tests.helpers import (
    JULY_EXPIRY,
    SURVIVING_IDS,
    row_multiset,
    data_file_mtimes,
    make_dates_df,
    ids,
    to_local_path,
    read_log_lines,
    make_plays_df,
)

SUMMER_EXPIRY = Expiry("2016-07-11", "2016-09-01", match="day")
TIMES = [
    "2016-06-30 12:00",
    "2016-07-10 23:59",
    "2016-07-11",
    "2016-08-15",
    "2016-09-01",
    None,
]
SURVIVING_TIMES = {"2016-06-30 12:00", "2016-07-10 23:59", "2016-09-01", None}


def partition_names(table: CatalogTable) -> list[str]:
    return sorted(row[PARTITION_NAME] for row in table.partitions().collect())


def read_times(table: CatalogTable) -> set:
    return {row.written for row in table.read().collect()}


@pytest.fixture
def by_month(run) -> CatalogTable:
    df = make_dates_df(run.spark, TIMES, "timestamp_ntz")
    return run.store(
        "events", df.withColumn("month", trunc("date_time", "month")), ["month"]
    )


def test_drops_expired_partitions_without_modifying_other_files(run):
    table = run.store("plays", make_plays_df(run.spark), ["date_time"])
    run.spark.sql(
        f"ALTER TABLE {table.sql_name} ADD PARTITION (date_time = '2016-07-12')"
    )
    mtimes_before = data_file_mtimes(run.tables_folder)
    purge_table(run, "plays", JULY_EXPIRY)
    expected = [
        "date_time=2016-07-10",
        "date_time=2016-07-14",
        "date_time=__HIVE_DEFAULT_PARTITION__",
    ]
    assert partition_names(table) == expected
    assert (
        sorted(path.name for path in to_local_path(table.location).glob("date_time=*"))
        == expected
    )
    assert data_file_mtimes(run.tables_folder).items() < mtimes_before.items()


def test_drops_more_partitions_than_fit_in_one_statement(run):
    df = run.spark.range(130).selectExpr(
        "id", "DATE '2016-07-10' + CAST(id AS int) AS date_time"
    )
    table = run.store("plays", df, ["date_time"])
    assert purge_table(run, "plays", Expiry()).n_deleted == 129
    assert partition_names(table) == ["date_time=2016-07-10"]


@pytest.mark.parametrize("scoped", [False, True])
def test_month_partitions_are_kept_rewritten_or_dropped(run, by_month, scoped):
    mtimes_before = data_file_mtimes(by_month.location)
    purge_table(
        run,
        "events",
        SUMMER_EXPIRY,
        scope=month_overlaps_range("month", SUMMER_EXPIRY) if scoped else None,
    )
    assert read_times(by_month) == SURVIVING_TIMES
    assert "month=2016-08-01" not in partition_names(by_month)
    removed = mtimes_before.items() - data_file_mtimes(by_month.location).items()
    assert {path.parent.name for path, _ in removed} == {"month=2016-08-01"}
    rewritten = data_file_mtimes(by_month.versions_folder)
    assert {path.parent.name for path in rewritten} == {"month=2016-07-01"}


def test_prunes_out_of_scope_partitions(run, by_month):
    # Deliberately corrupt test file.
    (
        to_local_path(by_month.location) / "month=2016-06-01" / "broken.parquet"
    ).write_text("not Parquet")
    assert (
        purge_table(
            run,
            "events",
            SUMMER_EXPIRY,
            scope=month_overlaps_range("month", SUMMER_EXPIRY),
        ).n_deleted
        == 2
    )


def test_rolling_purge_with_explicit_today_scans_only_expired_partitions(run):
    table = run.store("plays", make_plays_df(run.spark), ["date_time"])
    # Deliberately corrupt test file.
    (
        to_local_path(table.location) / "date_time=2016-07-14" / "broken.parquet"
    ).write_text("not Parquet")
    result = purge_older_than(run, "plays", keep_days=6, today="2016-07-20")
    assert (result.expiry.start, result.n_deleted) == (date(2016, 7, 10), 4)
    assert (
        purge_older_than(run, "plays", keep_days=6, today="2016-07-20").expiry.n_days
        == 0
    )


def test_rejects_scope_on_non_partition_column(run, by_month):
    with pytest.raises(InvalidArgument, match="partition columns"):
        purge_table(run, "events", SUMMER_EXPIRY, scope=col("written") > "2016")


def test_rejects_scope_that_excludes_expired_partition(run):
    run.store("plays", make_plays_df(run.spark), ["date_time"])
    with pytest.raises(InvalidArgument, match="date_time=2016-07-13"):
        purge_table(
            run,
            "plays",
            JULY_EXPIRY,
            step_days=1,
            scope=col("date_time") < "2016-07-12",
        )
    assert (run.read("plays").count(), read_log_lines(run)) == (7, [])


@pytest.mark.parametrize(
    "subfolder",
    [
        "month=2016-07-01/more",
        "month=2016-08-01/a/b",
        "month=2016-08-01/month=2016-08-01",
    ],
)
def test_rejects_subfolder_in_partition_to_rewrite_or_drop(run, by_month, subfolder):
    unexpired_df = make_dates_df(run.spark, ["2020-01-01"], "timestamp_ntz")
    unexpired_df.write.parquet(f"{by_month.location}/{subfolder}")
    mtimes_before = data_file_mtimes(run.tables_folder)
    with pytest.raises(InvalidArgument, match="Spark skips"):
        purge_table(run, "events", SUMMER_EXPIRY)
    assert (data_file_mtimes(run.tables_folder), read_log_lines(run)) == (
        mtimes_before,
        [],
    )


@pytest.mark.parametrize("step_days", [None, 1])
def test_rejects_day_partition_containing_only_a_subfolder(run, step_days):
    table = run.store("plays", make_plays_df(run.spark), ["date_time"])
    run.spark.sql(
        f"ALTER TABLE {table.sql_name} ADD PARTITION (date_time = '2016-07-12')"
    )
    make_plays_df(run.spark).write.parquet(
        f"{table.location}/date_time=2016-07-12/more"
    )
    with pytest.raises(InvalidArgument, match="/more"):
        purge_table(run, "plays", JULY_EXPIRY, step_days=step_days)
    assert (table.read().count(), read_log_lines(run)) == (7, [])


@pytest.mark.parametrize("partition_by", [["date_time"], ["date_time", "shelf"]])
def test_recounts_days_loaded_after_initial_count(run, partition_by):
    run.store(
        "plays", make_plays_df(run.spark).withColumn("shelf", lit(1)), partition_by
    )
    late_df = make_plays_df(run.spark, [(9, date(2016, 7, day)) for day in (12, 13)])
    late_batches = [late_df.withColumn("shelf", lit(2))]
    options = {
        "step_days": 1,
        "guard": lambda _: late_batches and run.append("plays", late_batches.pop()),
    }
    assert purge_table(run, "plays", JULY_EXPIRY, **options).n_deleted == 5
    assert ids(run.read("plays")) == SURVIVING_IDS


def test_rewritten_partition_supports_append_rewrite_and_drop(run, by_month):
    purge_table(run, "events", SUMMER_EXPIRY)
    late_df = make_dates_df(run.spark, ["2016-07-01", "2016-07-20"], "timestamp_ntz")
    run.append("events", late_df.withColumn("month", lit(date(2016, 7, 1))))
    assert purge_table(run, "events", SUMMER_EXPIRY).n_deleted == 1
    assert read_times(by_month) == SURVIVING_TIMES | {"2016-07-01"}
    assert (
        purge_table(run, "events", SUMMER_EXPIRY.starting("2016-07-01")).n_deleted == 2
    )
    assert "month=2016-07-01" not in partition_names(by_month)


def test_failures_preserve_surviving_rows_in_partially_expired_partition(
    run, by_month, monkeypatch
):
    with pytest.raises(PurgeStopped):
        purge_table(run, "events", SUMMER_EXPIRY, guard=stop_at(SUMMER_EXPIRY.start))
    assert read_times(by_month) == set(TIMES)

    def raise_timeout(table, partitions):
        raise TimeoutError

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(CatalogTable, "drop_partitions", raise_timeout)
        purge_table(run, "events", SUMMER_EXPIRY)
    assert read_times(by_month) >= SURVIVING_TIMES
    assert read_log_lines(run) == []
    purge_table(run, "events", SUMMER_EXPIRY)
    assert read_times(by_month) == SURVIVING_TIMES


@pytest.mark.parametrize(
    "partition_by", [["label"], ["label", "id"], ["label", "date_time"]]
)
def test_handles_special_characters_in_partition_values(run, partition_by):
    # Synthetic edge-case partition values.
    labels = [
        "a/b",
        "x=y",
        "100%",
        "a+b c",
        "it's",
        'say "?"',
        "back\\slash",
        "null",
        "é",
        None,
    ]
    df = make_plays_df(run.spark).withColumn("label", explode(lit(labels)))
    table = run.store("plays", df, partition_by)
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 3 * len(labels)
    assert row_multiset(table.read().select(df.columns)) == row_multiset(
        surviving_rows(df, JULY_EXPIRY)
    )


def test_matches_multi_column_partitions_on_the_full_key(run):
    df = run.spark.range(16).selectExpr(
        "id",
        "DATE '2016-07-10' + IF(id % 5 = 0, 1, 0) AS date_time",
        "id DIV 4 AS shelf",
        "id % 4 AS slot",
    )
    table = run.store("plays", df, ["shelf", "slot"])
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(table.read()) == [row_id for row_id in range(16) if row_id % 5]


def test_drops_fully_expired_null_partition(run):
    df = make_plays_df(run.spark).withColumn("shelf", expr("IF(id IN (2, 3), NULL, 1)"))
    table = run.store("plays", df, ["shelf"])
    purge_table(run, "plays", JULY_EXPIRY)
    assert (partition_names(table), ids(table.read())) == (["shelf=1"], SURVIVING_IDS)


@pytest.mark.parametrize("match", ["exact", "day"])
@pytest.mark.parametrize("sql_type", ["string", "timestamp", "timestamp_ntz"])
def test_supports_string_and_timestamp_partition_columns(run, sql_type, match):
    values = ["2016-07-10", "2016-07-11", "2016-07-11 12:30:00", None]
    table = run.store(
        "events", make_dates_df(run.spark, values, sql_type), ["date_time"]
    )
    purge_table(run, "events", replace(JULY_EXPIRY, match=match))
    unmatched_times = {"2016-07-11 12:30:00"} if match == "exact" else set()
    assert read_times(table) == {"2016-07-10", None} | unmatched_times
