"""Tests that an archive run can restart from any point without losing or duplicating rows."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error

from daysweep import (
    CountMismatch,
    InvalidArgument,
    PurgeStopped,
    UnfinishedHandover,
    archive_and_purge,
    create_archive,
    on_day,
    purge_table,
    stop_at,
)
from daysweep.jobs import handover
from daysweep.jobs.archive import Archive
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from daysweep.sources.storage import Storage
from tests.helpers import (
    ALL_IDS,
    EXPIRED_IDS,
    JULY_EXPIRY,
    SURVIVING_IDS,
    row_multiset,
    data_file_mtimes,
    fail_after_call,
    ids,
    make_run_in_new_session,
    make_plays_df,
)


@pytest.fixture
def archive(run, stored_plays) -> CatalogTable:
    return create_archive(run, "plays", "archive")


def move(run, expiry=JULY_EXPIRY, **options):
    return archive_and_purge(run, "plays", "archive", expiry, **options)


def interrupt_between_writes(run) -> None:
    with pytest.raises(PurgeStopped):
        move(run, guard=stop_at(JULY_EXPIRY.start))


def contents(run) -> tuple[list[int], list[int]]:
    return ids(run.read("plays")), ids(run.read("archive"))


def test_restart_completes_and_rerun_is_idempotent(run, archive):
    interrupt_between_writes(run)
    assert contents(run) == (ALL_IDS, EXPIRED_IDS)
    assert [move(run).n_deleted, move(run).n_deleted] == [3, 0]
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)
    assert archive.read().schema == run.read("plays").schema


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_rows_are_written_once_across_restart(run, monkeypatch, partition_by):
    run.store(
        "plays", make_plays_df(run.spark).withColumn("shelf", lit(1)), partition_by
    )
    create_archive(run, "plays", "archive")
    original_insert = CatalogTable.insert
    written_ids = []

    def record_and_insert(table, df):
        written_ids.append(ids(df))
        original_insert(table, df)

    monkeypatch.setattr(CatalogTable, "insert", record_and_insert)
    interrupt_between_writes(run)
    assert (written_ids, contents(run)) == ([EXPIRED_IDS], (ALL_IDS, EXPIRED_IDS))
    move(run)
    assert (written_ids, contents(run)) == (
        [EXPIRED_IDS, SURVIVING_IDS],
        (SURVIVING_IDS, EXPIRED_IDS),
    )


def test_custom_guard_is_called_once_after_all_writes(run):
    table = run.store("plays", make_plays_df(run.spark))
    create_archive(run, "plays", "archive")
    snapshots = []

    def record_state_and_stop(pending):
        staged_df = table.read_files(run.storage.files_under(table.versions_folder))
        snapshots.append((ids(staged_df), contents(run)))
        raise PurgeStopped("not now")

    with pytest.raises(PurgeStopped):
        move(run, guard=record_state_and_stop)
    assert snapshots == [(SURVIVING_IDS, (ALL_IDS, EXPIRED_IDS))]
    move(run)
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)


def test_restart_skips_source_file_lookup_when_files_are_unchanged(
    run, archive, monkeypatch
):
    interrupt_between_writes(run)
    failing_expr = raise_error(lit("a row was traced to its file")).cast("string")
    monkeypatch.setattr(handover, "source_file", lambda: failing_expr)
    assert move(make_run_in_new_session(run)).n_deleted == 3
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)


@pytest.mark.parametrize(
    "staying", [[], [(None, None, None)] * 2 + [(1, "", JULY_EXPIRY.end)]]
)
def test_restart_preserves_nulls_empty_strings_and_duplicates(run, staying):
    expired_rows = [(None, None, JULY_EXPIRY.start)] * 2 + [
        (1, "", JULY_EXPIRY.start),
        (1, None, JULY_EXPIRY.start),
    ]
    schema = "id int, platform string, date_time date"
    run.store("plays", create_small_df(run.spark, expired_rows + staying, schema))
    create_archive(run, "plays", "archive")
    interrupt_between_writes(run)
    assert [move(run).n_deleted, move(run).n_deleted] == [4, 0]
    assert (row_multiset(run.read("plays")), row_multiset(run.read("archive"))) == (
        Counter(staying),
        Counter(expired_rows),
    )


@pytest.mark.parametrize("first_run", [interrupt_between_writes, move])
def test_archives_late_arriving_duplicates_of_archived_rows(run, archive, first_run):
    first_run(run)
    run.append("plays", make_plays_df(run.spark))
    move(run)
    assert contents(run) == (sorted(SURVIVING_IDS * 2), sorted(EXPIRED_IDS * 2))


def test_concurrently_appended_rows_are_archived_before_deletion(run, archive):
    pending_appends = [make_plays_df(run.spark)]
    move(
        run,
        guard=lambda _: pending_appends and run.append("plays", pending_appends.pop()),
    )
    assert sorted(sum(contents(run), [])) == sorted(ALL_IDS * 2)
    move(run, step_days=2)
    assert contents(run) == (sorted(SURVIVING_IDS * 2), sorted(EXPIRED_IDS * 2))


def test_partial_archive_write_blocks_purge_until_complete(run, archive, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(CountMismatch):
        patch.setattr(Archive, "contents", lambda self, df, expiry: df.limit(1))
        move(run)
    assert ids(run.read("plays")) == ALL_IDS
    move(run)
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)


@pytest.mark.parametrize(
    "last_step", [(Storage, "write"), (CatalogTable, "with_note"), (Storage, "publish")]
)
def test_restart_after_crash_during_handover_archives_exactly_once(
    run, archive, last_step
):
    with fail_after_call(*last_step), pytest.raises(ConnectionError):
        move(make_run_in_new_session(run))
    move(make_run_in_new_session(run))
    assert (contents(run), run.table("plays").notes) == (
        (SURVIVING_IDS, EXPIRED_IDS),
        {},
    )


def test_crash_after_commit_does_not_block_other_purges(run, archive, layout):
    commit_method = "drop_partitions" if layout else "set_location"
    with fail_after_call(CatalogTable, commit_method), pytest.raises(ConnectionError):
        move(run)
    purge_table(make_run_in_new_session(run), "plays", on_day("2016-07-10"))
    assert (contents(run), run.table("plays").notes) == (([4, 4, 5], EXPIRED_IDS), {})


def test_competing_purge_and_changed_mtimes_do_not_duplicate_rows(run, archive):
    interrupt_between_writes(run)
    with pytest.raises(UnfinishedHandover):
        purge_table(
            make_run_in_new_session(run), "plays", on_day("2016-07-10"), step_days=1
        )
    for path in data_file_mtimes(run.tables_folder):
        os.utime(path, (1, 1))
    move(make_run_in_new_session(run))
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)


def test_wider_date_range_completes_interrupted_run(run, archive):
    interrupt_between_writes(run)
    move(run, JULY_EXPIRY.until("2016-08-01"))
    assert contents(run) == ([1, 5], [*EXPIRED_IDS, 4, 4])


def test_truncated_archive_blocks_purge(run, archive):
    interrupt_between_writes(run)
    run.spark.sql(f"TRUNCATE TABLE {archive.sql_name}")
    with pytest.raises(CountMismatch):
        move(run)
    assert ids(run.read("plays")) == ALL_IDS


def test_archive_can_be_date_partitioned_regardless_of_source_layout(run):
    make_plays_df(run.spark).write.format("orc").saveAsTable(f"{run.database}.plays")
    archive = run.ensure_table(
        "archive", make_plays_df(run.spark).schema, ["date_time"]
    )
    interrupt_between_writes(run)
    move(run)
    assert (contents(run), archive.partitions().count()) == (
        (SURVIVING_IDS, EXPIRED_IDS),
        2,
    )


def test_unfinished_run_blocks_rewrite(run):
    run.store("plays", make_plays_df(run.spark).coalesce(1))
    create_archive(run, "plays", "archive")
    interrupt_between_writes(run)
    with pytest.raises(UnfinishedHandover):
        move(run, on_day("2016-07-10"))
    move(run)
    move(run, on_day("2016-07-10"))
    assert contents(run) == ([4, 4, 5], [1, *EXPIRED_IDS])


def test_rows_archived_for_another_range_do_not_allow_purge(run):
    run.store("plays", make_plays_df(run.spark).coalesce(1))
    create_archive(run, "plays", "archive")
    with pytest.raises(PurgeStopped):
        move(run, on_day("2016-07-11"), guard=stop_at(JULY_EXPIRY.start))
    with pytest.raises(UnfinishedHandover):
        move(run, on_day("2016-07-14"))
    assert contents(run) == (ALL_IDS, [2, 2])


def test_swapping_source_and_archive_restores_rows(run):
    run.store("plays", make_plays_df(run.spark))
    create_archive(run, "plays", "archive")
    move(run)
    archive_and_purge(run, "archive", "plays", on_day("2016-07-11"))
    assert contents(run) == ([1, 2, 2, 4, 4, 5], [3])
    move(run)
    assert contents(run) == (SURVIVING_IDS, EXPIRED_IDS)


def test_archive_is_written_with_its_own_table_properties(run):
    run.store("plays", make_plays_df(run.spark))
    archive = create_archive(run, "plays", "archive")
    gzip_properties = "TBLPROPERTIES ('parquet.compression' = 'gzip')"
    run.spark.sql(f"ALTER TABLE {archive.sql_name} SET {gzip_properties}")
    interrupt_between_writes(run)
    assert {path.suffixes[-2] for path in data_file_mtimes(archive.location)} == {".gz"}


def test_rejects_invalid_archive_tables(run):
    run.store_all(
        {
            "plays": make_plays_df(run.spark),
            "narrow": make_plays_df(run.spark).drop("id"),
        }
    )
    for name in ("plays", "narrow", "missing"):
        with pytest.raises(InvalidArgument):
            archive_and_purge(run, "plays", name, JULY_EXPIRY)
    assert ids(run.read("plays")) == ALL_IDS
