"""Tests for purging stored tables: behavior common to all layouts, and date range selection."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_add, lit, struct, to_json

from daysweep import (
    CountMismatch,
    Expiry,
    InvalidArgument,
    PurgeStopped,
    TablesFailed,
    purge,
    purge_older_than,
    purge_table,
    purge_tables,
    purge_with_ledger,
    repair_finished_days,
    resume_purge,
    stop_at,
    time_limit,
)
from daysweep.operators.logs import find_interrupted_days
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from daysweep.sources.log import append_log
from tests.helpers import (
    ALL_IDS,
    JULY_EXPIRY,
    JULY_LOG,
    SURVIVING_IDS,
    row_multiset,
    data_file_mtimes,
    make_dates_df,
    make_finish_line,
    fail_first_task_attempts,
    ids,
    to_local_path,
    make_log_df,
    read_log_lines,
    make_plays_df,
    make_start_line,
    make_completed_log,
)

FIRST, SECOND, THIRD = JULY_EXPIRY.days()


def test_purge_deletes_counts_and_logs(run, stored_plays):
    schema = run.read("plays").schema
    result = purge_table(run, "plays", JULY_EXPIRY)
    assert result.deleted_by_day == {FIRST: 2, THIRD: 1}
    assert (ids(run.read("plays")), run.read("plays").schema) == (SURVIVING_IDS, schema)
    assert read_log_lines(run) == JULY_LOG
    assert [table.name for table in run.spark.catalog.listTables(run.database)] == [
        "plays"
    ]


def test_rerun_writes_only_log_lines(run, stored_plays):
    purge_table(run, "plays", JULY_EXPIRY)
    mtimes_before = data_file_mtimes(run.tables_folder)
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 0
    assert purge_table(run, "plays", JULY_EXPIRY.starting("2020-01-01")).n_deleted == 0
    assert data_file_mtimes(run.tables_folder) == mtimes_before
    assert read_log_lines(run) == [*JULY_LOG, *JULY_LOG, *make_completed_log()]


def test_next_run_deletes_late_arriving_rows(run, stored_plays):
    purge_table(run, "plays", JULY_EXPIRY)
    run.append("plays", make_plays_df(run.spark))
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 3
    assert ids(run.read("plays")) == sorted(SURVIVING_IDS * 2)


def test_fully_purged_table_supports_read_and_append(run, layout):
    run.store("plays", make_plays_df(run.spark, [(1, FIRST)]), layout)
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(run.read("plays")) == []
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 0
    run.append("plays", make_plays_df(run.spark))
    assert ids(run.read("plays")) == ALL_IDS


def test_failure_before_commit_has_no_side_effects(run, stored_plays):
    mtimes_before = data_file_mtimes(run.tables_folder)
    with pytest.raises(PurgeStopped):
        purge_table(run, "plays", JULY_EXPIRY, guard=stop_at(FIRST))
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])
    assert data_file_mtimes(run.tables_folder) == mtimes_before
    purge_table(run, "plays", JULY_EXPIRY, guard=time_limit(600))
    assert (ids(run.read("plays")), read_log_lines(run)) == (SURVIVING_IDS, JULY_LOG)


def test_exceeded_time_limit_stops_run_before_any_write(run, stored_plays, monkeypatch):
    monkeypatch.setattr(
        CatalogTable, "insert", lambda *_: pytest.fail("the table was copied")
    )
    with pytest.raises(PurgeStopped):
        purge_table(run, "plays", JULY_EXPIRY, guard=time_limit(0), log_ahead=True)
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])


def test_step_containing_stop_day_copies_no_data(run, stored_plays, monkeypatch):
    monkeypatch.setattr(
        CatalogTable, "insert", lambda *_: pytest.fail("the table was copied")
    )
    with pytest.raises(PurgeStopped):
        purge_table(run, "plays", JULY_EXPIRY, guard=stop_at(THIRD))
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_unexpected_stop_discards_staged_files(run, partition_by):
    run.store(
        "plays", make_plays_df(run.spark).withColumn("shelf", lit(1)), partition_by
    )
    mtimes_before = data_file_mtimes(run.tables_folder)

    def stop_after_staging(pending):
        assert data_file_mtimes(run.tables_folder).keys() > mtimes_before.keys()
        raise PurgeStopped("not now")

    with pytest.raises(PurgeStopped):
        purge_table(run, "plays", JULY_EXPIRY, guard=stop_after_staging)
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])
    assert data_file_mtimes(run.tables_folder) == mtimes_before


def test_write_ahead_log_records_interrupted_day(run, stored_plays):
    observed_states = []

    def record_state_and_stop(pending):
        observed_states.append((read_log_lines(run), ids(run.read("plays"))))
        stop_at(THIRD)(pending)

    with pytest.raises(PurgeStopped):
        purge_table(
            run,
            "plays",
            JULY_EXPIRY,
            step_days=1,
            guard=record_state_and_stop,
            log_ahead=True,
        )
    remaining_ids = [1, 3, 4, 4, 5]
    assert observed_states == [
        (JULY_LOG[:1], ALL_IDS),
        (JULY_LOG[:3], remaining_ids),
        (JULY_LOG[:5], remaining_ids),
    ]
    assert (read_log_lines(run), ids(run.read("plays"))) == observed_states[-1]
    assert [row.day for row in find_interrupted_days(run.log()).collect()] == [THIRD]


@pytest.mark.parametrize("step_days", [None, 2])
def test_completed_write_ahead_log_matches_default_log(run, stored_plays, step_days):
    result = purge_table(run, "plays", JULY_EXPIRY, step_days=step_days, log_ahead=True)
    assert result.deleted_by_day == {FIRST: 2, THIRD: 1}
    purge_table(
        run,
        "plays",
        JULY_EXPIRY.starting("2020-01-01"),
        step_days=step_days,
        log_ahead=True,
    )
    assert (ids(run.read("plays")), read_log_lines(run)) == (
        SURVIVING_IDS,
        [*JULY_LOG, *make_completed_log()],
    )


def test_stop_preserves_committed_steps(run, stored_plays):
    with pytest.raises(PurgeStopped):
        purge_table(run, "plays", JULY_EXPIRY, step_days=1, guard=stop_at(THIRD))
    assert (ids(run.read("plays")), read_log_lines(run)) == (
        [1, 3, 4, 4, 5],
        JULY_LOG[:4],
    )
    assert resume_purge(run, "plays", JULY_EXPIRY).expiry.start == THIRD
    assert (ids(run.read("plays")), read_log_lines(run)) == (SURVIVING_IDS, JULY_LOG)


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_row_count_mismatch_prevents_commit(run, monkeypatch, partition_by):
    run.store(
        "plays", make_plays_df(run.spark).withColumn("shelf", lit(1)), partition_by
    )
    original_insert = CatalogTable.insert
    monkeypatch.setattr(
        CatalogTable, "insert", lambda table, df: original_insert(table, df.distinct())
    )
    with pytest.raises(CountMismatch, match="expected 7 rows, but found 3 kept"):
        purge_table(run, "plays", JULY_EXPIRY)
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])


def test_timeout_after_set_location_keeps_new_files(run, monkeypatch):
    run.store("plays", make_plays_df(run.spark))
    original_set_location = CatalogTable.set_location

    def set_location_then_time_out(table, folder):
        original_set_location(table, folder)
        raise TimeoutError

    monkeypatch.setattr(CatalogTable, "set_location", set_location_then_time_out)
    with pytest.raises(TimeoutError):
        purge_table(run, "plays", JULY_EXPIRY)
    assert (ids(run.read("plays")), read_log_lines(run)) == (SURVIVING_IDS, [])


def test_preserves_format_options_bucketing_and_nested_values(run):
    table_name = f"{run.database}.plays"
    df = make_plays_df(run.spark).selectExpr(
        "*",
        "IF(id > 1, array_repeat(named_struct('a b', map(id, NULL + id)), id - 4), NULL) AS x",
    )
    df.write.format("orc").option("compression", "zlib").bucketBy(3, "id").saveAsTable(
        table_name
    )
    before = run.table("plays")
    purge_table(run, "plays", JULY_EXPIRY)
    after = run.table("plays")
    assert (after.file_format, after.bucketed, after.columns) == (
        "orc",
        True,
        before.columns,
    )
    assert all(
        path.name.endswith(".zlib.orc") for path in data_file_mtimes(after.location)
    )
    assert ids(after.read().filter("id = 4")) == [4, 4]
    row_json = to_json(struct("*"))
    assert row_multiset(after.read().select(row_json)) == row_multiset(
        df.filter("id IN (1, 4, 5)").select(row_json)
    )


def test_staging_table_inherits_only_file_format_properties(run):
    table_name = run.store("plays", make_plays_df(run.spark)).sql_name
    properties = "'parquet.compression' = 'gzip', 'external.table.purge' = 'true'"
    run.spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ({properties})")
    with run.staging(run.table("plays")) as version:
        inherited = run.spark.sql(
            f"SHOW TBLPROPERTIES {version.staged.sql_name}"
        ).collect()
    assert inherited == [
        ("option.parquet.compression", "gzip"),
        ("parquet.compression", "gzip"),
    ]


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_task_retries_do_not_write_duplicates(run, monkeypatch, partition_by):
    day = date_add(lit(FIRST), (col("id") % 6).cast("int"))
    plays_df = run.spark.range(60_000).withColumns({"date_time": day, "shelf": lit(1)})
    run.store("plays", plays_df.coalesce(2), partition_by)
    original_insert = CatalogTable.insert
    monkeypatch.setattr(
        CatalogTable,
        "insert",
        lambda table, df: original_insert(table, fail_first_task_attempts(df)),
    )
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(run.read("plays")) == [
        row_id for row_id in range(60_000) if row_id % 6 >= 3
    ]


def test_purges_external_table_with_special_characters_in_path(run, tmp_path):
    folder = tmp_path / "play data + 100% é"
    make_plays_df(run.spark).write.option("path", str(folder)).saveAsTable(
        f"{run.database}.plays"
    )
    purge_table(
        run,
        "plays",
        JULY_EXPIRY,
        guard=lambda _: run.append("plays", make_plays_df(run.spark)),
    )
    assert ids(run.read("plays")) == sorted(SURVIVING_IDS + ALL_IDS)
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(run.read("plays")) == sorted(SURVIVING_IDS * 2)
    assert {path.name for path in tmp_path.iterdir()} == {
        folder.name,
        f"{folder.name}.versions",
    }


def test_only_the_named_table_is_purged_and_logged(run):
    run.store_all(
        {
            "user_album_play_day": make_plays_df(run.spark),
            "likes": make_plays_df(run.spark),
        }
    )
    purge(run, "2016-07-13", "LIKES")
    assert (ids(run.read("user_album_play_day")), ids(run.read("likes"))) == (
        ALL_IDS,
        [1, 2, 2, 5],
    )
    assert read_log_lines(run)[0] == make_start_line("2016-07-13", "likes")
    purge(run, "", "")
    assert ids(run.read("user_album_play_day")) == [1, 5]


@pytest.mark.parametrize(
    "attempt",
    [
        lambda run: purge(run, "2016-7-11", "plays"),
        lambda run: purge(run, table="missing"),
        # Simulated SQL injection through the table name.
        lambda run: purge(run, table="plays where 1=1"),
        lambda run: purge_table(run, "plays", Expiry(column="id")),
        lambda run: purge_table(run, "plays", JULY_EXPIRY, step_days=0),
        lambda run: purge_table(run, "plays", JULY_EXPIRY, scope=col("id") == 2),
        lambda run: purge_older_than(run, "plays", -1),
        lambda run: purge_older_than(run, "plays", 1, clock_column="missing"),
    ],
)
def test_invalid_arguments_have_no_side_effects(run, attempt):
    run.store("plays", make_plays_df(run.spark))
    with pytest.raises(InvalidArgument):
        attempt(run)
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])


@pytest.mark.parametrize("kind", ["VIEW {} AS", "TABLE {} USING csv AS"])
def test_rejects_views_and_unsupported_formats(run, kind):
    run.spark.sql(
        f"CREATE {kind.format(f'{run.database}.t')} SELECT current_date() AS date_time"
    )
    with pytest.raises(InvalidArgument, match="not a Parquet or ORC table"):
        purge_table(run, "t", JULY_EXPIRY)


def test_rejects_streaming_file_sink_table(run):
    (
        to_local_path(run.store("plays", make_plays_df(run.spark)).location)
        / "_spark_metadata"
    ).mkdir()
    with pytest.raises(InvalidArgument, match="file sink"):
        purge_table(run, "plays", JULY_EXPIRY)


def test_rejects_purge_when_spark_could_skip_files(run, configure):
    table = run.store("plays", make_plays_df(run.spark))
    make_plays_df(run.spark).write.parquet(f"{table.location}/nested")
    with pytest.raises(InvalidArgument, match="/nested"):
        purge_table(run, "plays", JULY_EXPIRY)

    make_plays_df(run.spark).write.option("ignoreCorruptFiles", True).saveAsTable(
        f"{run.database}.likes"
    )
    with pytest.raises(InvalidArgument, match="ignoreCorruptFiles"):
        purge_table(run, "likes", JULY_EXPIRY)
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    with pytest.raises(InvalidArgument, match="ignoreCorruptFiles"):
        purge_table(run, "plays", JULY_EXPIRY)


def test_ledger_reports_daily_deleted_and_remaining_counts(run, stored_plays):
    ledger = sorted(purge_with_ledger(run, "plays", JULY_EXPIRY).collect())
    assert ledger == [(FIRST, 2, 5), (SECOND, 0, 5), (THIRD, 1, 4)]


def test_resume_without_log_entries_for_table_uses_full_range(run):
    run.store("plays", make_plays_df(run.spark))
    append_log(
        make_log_df(run.spark, [make_finish_line("2016-07-12", "likes")]), run.log_path
    )
    assert resume_purge(run, "plays", JULY_EXPIRY).expiry == JULY_EXPIRY


def test_repair_purges_only_finished_days_with_remaining_rows(run, stored_plays):
    finish_lines = [make_finish_line(f"2016-07-{day}") for day in (10, 12, 13, 14)]
    append_log(make_log_df(run.spark, finish_lines), run.log_path)
    assert repair_finished_days(run, "plays", JULY_EXPIRY).n_deleted == 2
    assert ids(run.read("plays")) == [2, 2, 4, 4, 5]
    assert repair_finished_days(run, "plays", JULY_EXPIRY).n_deleted == 0
    assert read_log_lines(run) == [
        *finish_lines,
        *make_completed_log("2016-07-10", "2016-07-13"),
        *make_completed_log(),
    ]


def test_repair_skips_days_without_matching_rows(run):
    run.store(
        "plays",
        make_dates_df(run.spark, ["2016-07-11", "2016-07-12 09:00"], "timestamp_ntz"),
    )
    append_log(make_log_df(run.spark, JULY_LOG), run.log_path)
    assert list(repair_finished_days(run, "plays", JULY_EXPIRY).expiry.days()) == [
        FIRST
    ]
    assert list(repair_finished_days(run, "plays", JULY_EXPIRY).expiry.days()) == []


def test_rewrite_lists_table_files_twice(run, monkeypatch):
    run.store("plays", make_plays_df(run.spark))
    listings = []
    original_snapshot = CatalogTable.snapshot
    monkeypatch.setattr(
        CatalogTable,
        "snapshot",
        lambda table: listings.append(table) or original_snapshot(table),
    )
    monkeypatch.setattr(run.storage, "files_under", listings.append)
    purge_table(run, "plays", JULY_EXPIRY)
    assert len(listings) == 2


@pytest.mark.parametrize("step_days", [None, 2])
def test_rolling_purge_logs_from_earliest_row_date(run, stored_plays, step_days):
    purge_older_than(run, "plays", keep_days=7, today="2016-07-20", step_days=step_days)
    assert read_log_lines(run) == make_completed_log(
        "2016-07-10", "2016-07-11", "2016-07-12"
    )


@pytest.mark.parametrize(
    ("latest_load", "keep_days", "left"),
    [
        (datetime(2016, 7, 20, 23, 59), 7, [3, 4, 5]),
        (datetime(2016, 7, 20), 6, [4, 5]),
        (datetime(2016, 7, 20), 1_000_000, [1, 2, 3, 4, 5]),
        (None, 0, [1, 2, 3, 4, 5]),
    ],
)
def test_retention_window_is_relative_to_latest_load(run, latest_load, keep_days, left):
    days = [
        date(1970, 1, 1),
        date(2016, 7, 12),
        date(2016, 7, 13),
        date(2099, 1, 1),
        None,
    ]
    rows = [
        (row_id, day, latest_load if row_id == 5 else None)
        for row_id, day in enumerate(days, start=1)
    ]
    schema = "id int, date_time date, loaded_at timestamp_ntz"
    run.store("plays", create_small_df(run.spark, rows, schema))
    purge_older_than(run, "plays", keep_days)
    assert ids(run.read("plays")) == left


@pytest.mark.parametrize("sql_type", ["string", "timestamp", "timestamp_ntz"])
def test_rolling_purge_deletes_whole_days(run, sql_type):
    values = ["1999-12-31 12:00:00", "2016-07-12 23:59:59", "2016-07-13 00:00:00", None]
    run.store("events", make_dates_df(run.spark, values, sql_type))
    purge_older_than(run, "events", keep_days=7, today="2016-07-20")
    assert {row.written for row in run.read("events").collect()} == set(values[2:])


def test_validates_all_tables_before_purging(run):
    run.store_all(
        {"plays": make_plays_df(run.spark), "likes": make_plays_df(run.spark)}
    )
    for invalid_rules in ({"likes": Expiry(column="missing")}, {"PLAYS": JULY_EXPIRY}):
        with pytest.raises(InvalidArgument):
            purge_tables(run, {"plays": JULY_EXPIRY, **invalid_rules})
    report_df = purge_tables(run, {"plays": JULY_EXPIRY, "likes": Expiry()})
    assert sorted(report_df.collect()) == [("likes", 7, 5, 2, 1), ("plays", 7, 3, 4, 1)]


def test_failed_table_does_not_block_other_tables(run):
    run.store_all(
        {"likes": make_plays_df(run.spark), "plays": make_plays_df(run.spark)}
    )
    likes_table = run.table("likes")
    run.lock_wait_seconds = 0
    with run.lock(likes_table), pytest.raises(TablesFailed) as exc_info:
        purge_tables(run, {"likes": JULY_EXPIRY, "plays": JULY_EXPIRY})
    assert list(exc_info.value.errors) == ["likes"]
    assert (ids(run.read("likes")), ids(run.read("plays"))) == (ALL_IDS, SURVIVING_IDS)
    assert read_log_lines(run) == JULY_LOG
