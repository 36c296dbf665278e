"""Old table versions are deleted only by the run that created them, and only once unused."""

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, when

from daysweep import (
    InvalidArgument,
    RetentionError,
    Sandbox,
    on_day,
    purge_table,
    reclaim_storage,
    recover_inserts,
    unexplained_folders,
    unused_folders,
)
from daysweep.sources.storage import Storage, files_of
from tests.helpers import (
    ALL_IDS,
    JULY_EXPIRY,
    SURVIVING_IDS,
    data_file_mtimes,
    fail_after_call,
    ids,
    make_run_in_new_session,
    to_local_path,
    make_plays_df,
)


def test_reclaim_leaves_only_current_table_files(run, stored_plays):
    purge_table(run, "plays", JULY_EXPIRY, step_days=1)
    assert reclaim_storage(run, "plays") == []
    assert set(data_file_mtimes(run.tables_folder)) == set(
        map(to_local_path, files_of(run.read("plays")))
    )
    assert (ids(run.read("plays")), unused_folders(run.table("plays"))) == (
        SURVIVING_IDS,
        [],
    )


def test_folder_owned_by_another_run_is_reported_but_not_deleted(run):
    original_location = run.store("plays", make_plays_df(run.spark)).location
    mtimes_before = data_file_mtimes(original_location)
    other_run = make_run_in_new_session(run)
    purge_table(other_run, "plays", JULY_EXPIRY, step_days=1)
    assert (
        reclaim_storage(other_run, "plays")
        == unused_folders(run.table("plays"))
        == [original_location]
    )
    assert data_file_mtimes(original_location) == mtimes_before


def test_dropped_external_partitions_are_reported_but_not_deleted(run, tmp_path):
    writer = make_plays_df(run.spark).write.option("path", str(tmp_path / "plays"))
    writer.partitionBy("date_time").saveAsTable(f"{run.database}.plays")
    mtimes_before = data_file_mtimes(tmp_path)
    purge_table(run, "plays", JULY_EXPIRY)
    dropped_folders = [
        f"file:{tmp_path}/plays/date_time=2016-07-{day}" for day in (11, 13)
    ]
    assert (
        reclaim_storage(run, "plays")
        == unused_folders(run.table("plays"))
        == dropped_folders
    )
    assert (ids(run.read("plays")), data_file_mtimes(tmp_path)) == (
        SURVIVING_IDS,
        mtimes_before,
    )


@pytest.mark.parametrize("partition_by", [["date_time"], ["shelf", "date_time"]])
def test_late_append_does_not_restore_dropped_partition_files(
    run, tmp_path, partition_by
):
    extra_columns = {
        "shelf": when(col("date_time") == JULY_EXPIRY.start, "").otherwise("a/b 100%")
    }
    writer = (
        make_plays_df(run.spark)
        .withColumns(extra_columns)
        .write.option("path", str(tmp_path / "my plays"))
    )
    writer.partitionBy(partition_by).saveAsTable(f"{run.database}.plays")
    purge_table(run, "plays", JULY_EXPIRY)
    for row_id, day in enumerate(JULY_EXPIRY.days(), start=6):
        run.append(
            "plays",
            make_plays_df(run.spark, [(row_id, day)]).withColumns(extra_columns),
        )
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6, 7, 8]
    assert purge_table(run, "plays", JULY_EXPIRY).n_deleted == 3


def test_reclaim_preserves_version_restored_by_rollback(run):
    table = run.store("plays", make_plays_df(run.spark))
    purge_table(run, "plays", JULY_EXPIRY)
    table.set_location(table.location)
    assert reclaim_storage(run, "plays") == unused_folders(run.table("plays")) == []
    assert ids(run.read("plays")) == ALL_IDS


def test_owning_run_reclaims_folders_recorded_by_other_runs(run, stored_plays):
    for day in ("2016-07-11", "2016-07-13"):
        purge_table(make_run_in_new_session(run), "plays", on_day(day))
    mtimes_before = data_file_mtimes(run.tables_folder)
    assert reclaim_storage(make_run_in_new_session(run), "plays") == unused_folders(
        run.table("plays")
    )
    assert data_file_mtimes(run.tables_folder) == mtimes_before
    assert reclaim_storage(run, "plays") == []
    assert set(data_file_mtimes(run.tables_folder)) == set(
        map(to_local_path, files_of(run.read("plays")))
    )


def test_untracked_folders_are_not_deleted_or_listed_as_unused(run):
    table = run.store("plays", make_plays_df(run.spark))
    purge_table(run, "plays", JULY_EXPIRY)
    untracked_folders = [f"{table.versions_folder}/unknown", f"{table.location}/nested"]
    for folder in untracked_folders:
        make_plays_df(run.spark).write.parquet(folder)
    mtimes_before = data_file_mtimes(run.tables_folder)
    assert reclaim_storage(run, "plays") == [table.location]
    assert data_file_mtimes(run.tables_folder) == mtimes_before
    assert unused_folders(table.current()) == []
    assert unexplained_folders(table.current()) == [table.location, *untracked_folders]


@pytest.fixture
def insert_unawares(run):
    """Return a function that inserts a row from a session with stale, pre-purge table metadata."""
    table_name = run.store("plays", make_plays_df(run.spark)).sql_name
    stale_sessions = {row_id: run.spark.newSession() for row_id in (6, 7)}
    for session in stale_sessions.values():
        session.table(table_name).count()
    purge_table(make_run_in_new_session(run), "plays", JULY_EXPIRY)
    return lambda row_id: stale_sessions[row_id].sql(
        f"INSERT INTO {table_name} VALUES ({row_id}, DATE '2016-07-11')"
    )


def test_stale_insert_is_recovered_even_after_its_folder_was_deleted(
    run, insert_unawares
):
    for row_id in (6, 7):
        insert_unawares(row_id)
        assert (unused_folders(run.table("plays")), max(ids(run.read("plays")))) == (
            [],
            row_id - 1,
        )
        assert reclaim_storage(run, "plays") == []
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6, 7]
    assert set(data_file_mtimes(run.tables_folder)) == set(
        map(to_local_path, files_of(run.read("plays")))
    )


@pytest.mark.parametrize("last_step", ["write", "publish"])
def test_interrupted_recovery_completes_exactly_once(run, insert_unawares, last_step):
    insert_unawares(6)
    insert_unawares(7)
    with fail_after_call(Storage, last_step), pytest.raises(ConnectionError):
        recover_inserts(make_run_in_new_session(run), "plays")
    assert unused_folders(run.table("plays")) == []
    assert [
        recover_inserts(make_run_in_new_session(run), "plays") for _ in range(2)
    ] == [0, 0]
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6, 7]


def test_storage_refuses_to_modify_unowned_paths(spark, tmp_path):
    storage = Storage(spark)
    unowned_folder = tmp_path / "theirs"
    unowned_folder.mkdir()
    owned_folder = storage.new_folder(str(tmp_path))
    to_local_path(f"{owned_folder}_2").mkdir()
    for path in (
        str(unowned_folder),
        str(tmp_path),
        f"{owned_folder}/../theirs",
        f"{owned_folder}_2",
    ):
        with pytest.raises(RetentionError, match="not made by this run"):
            storage.remove(path)
        with pytest.raises(RetentionError, match="not made by this run"):
            storage.move(path, f"{owned_folder}/taken")
    with pytest.raises(RetentionError, match="could not move"):
        storage.move(owned_folder, str(unowned_folder))
    storage.remove(owned_folder)
    assert set(tmp_path.iterdir()) == {
        unowned_folder,
        to_local_path(f"{owned_folder}_2"),
    }


def test_sandbox_uses_checkpoint_dir_and_cleans_up_on_close(spark):
    with Sandbox(spark) as sandbox:
        sandbox.store("plays", make_plays_df(spark))
        assert to_local_path(sandbox.folder).parent == to_local_path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not to_local_path(sandbox.folder).exists()
    assert not spark.catalog.databaseExists(sandbox.database)
    sandbox.close()


def test_scratch_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda context: None)
    assert to_local_path(Storage(spark).scratch_folder()).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidArgument, match=r"spark\.checkpoint\.dir"):
        Storage(spark).scratch_folder()
