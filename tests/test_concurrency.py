"""Tests for purges that run concurrently with writers, readers and other purges."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from daysweep import (
    InvalidArgument,
    Run,
    TableChanged,
    TableLocked,
    on_day,
    purge_table,
)
from daysweep.jobs import partitioned
from daysweep.sources.lock import break_lock
from daysweep.sources.storage import files_of
from tests.helpers import (
    ALL_IDS,
    JULY_EXPIRY,
    SURVIVING_IDS,
    ids,
    read_log_lines,
    make_plays_df,
)


@pytest.fixture
def other(run) -> Run:
    """Return a second run on the same database, with its own Spark session and caches."""
    return Run(run.spark.newSession(), f"{run.folder}/other_log", run.database)


def make_one_shot_guard(action):
    """Return a guard that runs the action on its first call only."""
    remaining_actions = [action]
    return lambda pending: remaining_actions and remaining_actions.pop()()


def test_concurrently_appended_rows_are_retained_exactly_once(run, other, stored_plays):
    late_df = make_plays_df(
        other.spark,
        [(2, date(2016, 8, 1)), (2, date(2016, 8, 1)), (9, JULY_EXPIRY.start)],
    )
    purge_table(
        run,
        "plays",
        JULY_EXPIRY,
        guard=make_one_shot_guard(lambda: other.append("plays", late_df)),
    )
    assert ids(run.read("plays").filter("id != 9")) == sorted([*SURVIVING_IDS, 2, 2])
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(run.read("plays")) == sorted([*SURVIVING_IDS, 2, 2])


def test_append_uses_new_table_location_after_purge(run, other):
    run.store("plays", make_plays_df(run.spark))
    other.append("plays", make_plays_df(other.spark, [(6, None)]))
    assert ids(other.read("plays")) == [*ALL_IDS, 6]
    purge_table(run, "plays", JULY_EXPIRY)
    other.append("plays", make_plays_df(other.spark, [(7, None)]))
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6, 7]


def test_concurrent_appends_and_purges_keep_table_consistent(run, other, stored_plays):
    def append_rows(row_id: int) -> None:
        other.append(
            "plays",
            make_plays_df(other.spark, [(row_id, None), (row_id, JULY_EXPIRY.start)]),
        )

    with ThreadPoolExecutor(3) as pool:
        futures = []
        for row_id in range(10, 16):
            futures += [
                pool.submit(append_rows, row_id),
                pool.submit(purge_table, run, "plays", JULY_EXPIRY),
            ]
    results = [future.result() for future in futures] + [
        purge_table(run, "plays", JULY_EXPIRY)
    ]
    assert ids(run.read("plays")) == [*SURVIVING_IDS, *range(10, 16)]
    assert sum(result.n_deleted for result in results if result) == 3 + 6


def test_purge_does_not_restore_rows_deleted_by_concurrent_purge(
    run, other, stored_plays
):
    run_concurrent_purge = make_one_shot_guard(
        lambda: purge_table(other, "plays", on_day("2016-07-14"))
    )
    purge_table(run, "plays", JULY_EXPIRY, guard=run_concurrent_purge)
    assert ids(run.read("plays")) == [1, 5]


def test_handles_partitions_dropped_concurrently_during_count(run, other, monkeypatch):
    run.store("plays", make_plays_df(run.spark), ["date_time"])
    run_concurrent_purge = make_one_shot_guard(
        lambda: purge_table(other, "plays", on_day("2016-07-11"))
    )

    def list_files_then_purge(df):
        files = files_of(df)
        run_concurrent_purge(None)
        return files

    monkeypatch.setattr(partitioned, "files_of", list_files_then_purge)
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 1
    assert ids(run.read("plays")) == SURVIVING_IDS


def test_concurrently_added_column_keeps_its_values(run, other):
    table = run.store("plays", make_plays_df(run.spark))

    def add_column_and_append() -> None:
        other.spark.sql(f"ALTER TABLE {table.sql_name} ADD COLUMNS (note string)")
        other.append(
            "plays",
            make_plays_df(other.spark, [(6, None)]).selectExpr("*", "'new' AS note"),
        )

    purge_table(
        run, "plays", JULY_EXPIRY, guard=make_one_shot_guard(add_column_and_append)
    )
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6]
    assert ids(run.read("plays").filter("note = 'new'")) == [6]


def test_purge_aborts_when_writer_repeatedly_bypasses_lock(run, other):
    table = run.store("plays", make_plays_df(run.spark))
    with pytest.raises(TableChanged):
        writer = make_plays_df(other.spark).write
        purge_table(
            run,
            "plays",
            JULY_EXPIRY,
            guard=lambda _: writer.insertInto(table.sql_name, True),
        )
    assert (ids(run.read("plays")), read_log_lines(run)) == (ALL_IDS, [])


def test_in_flight_query_reads_pre_purge_snapshot(run, other):
    run.store("plays", make_plays_df(run.spark))
    snapshot_df = other.read("plays")
    purge_table(run, "plays", JULY_EXPIRY)
    assert ids(snapshot_df) == ALL_IDS


def test_lock_blocks_writes_until_released_or_broken(run, other):
    table = run.store("plays", make_plays_df(run.spark))
    other.lock_wait_seconds = 0.1
    with run.lock(table):
        with pytest.raises(TableLocked):
            other.append("plays", make_plays_df(other.spark))
        with pytest.raises(TableLocked):
            purge_table(other, "plays", JULY_EXPIRY)
        assert ids(run.read("plays")) == ALL_IDS
        break_lock(table)
        purge_table(other, "plays", JULY_EXPIRY)
    with pytest.raises(KeyError), run.lock(table):
        raise KeyError
    other.append("plays", make_plays_df(other.spark, [(6, None)]))
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6]


def test_append_requires_matching_columns(run):
    run.store("plays", make_plays_df(run.spark))
    run.append("plays", make_plays_df(run.spark, [(6, None)]).select("date_time", "id"))
    with pytest.raises(InvalidArgument, match="has the columns"):
        run.append("plays", make_plays_df(run.spark).selectExpr("*", "1 AS extra"))
    assert ids(run.read("plays")) == [*ALL_IDS, 6]
