"""Streaming results are independent of micro-batch boundaries and failure timing."""

import os
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from daysweep import (
    InvalidArgument,
    Policy,
    Schedule,
    count_expired,
    follow_logs,
    load_unexpired,
    on_day,
    purge_table,
    read_arrivals,
    serve_requests,
    unused_folders,
)
from daysweep.operators.requests import REQUEST_SCHEMA
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from daysweep.sources.storage import Storage, files_of, parent_path
from daysweep.streaming.aggregates import SHARD_COLUMN
from tests.helpers import (
    ALL_IDS,
    JULY_EXPIRY,
    JULY_LOG,
    SURVIVING_IDS,
    data_file_mtimes,
    fail_after_call,
    make_finish_line,
    ids,
    make_log_df,
    read_log_lines,
    make_plays_df,
)

FIRST, SECOND, THIRD = JULY_EXPIRY.days()


class Feed:
    """Test harness that streams files from a landing folder, one file per micro-batch."""

    def __init__(
        self, folder: Path, start: Callable[[DataFrame, Schedule], StreamingQuery]
    ):
        self.landing = str(folder / "landing")
        self.checkpoint = str(folder / "checkpoint")
        self._start = start

    def deliver(self, *dfs: DataFrame) -> "Feed":
        for df in dfs:
            df.coalesce(1).write.mode("append").parquet(self.landing)
        self.arrivals = read_arrivals(df.sparkSession, self.landing, df.schema, 1)
        return self

    def start(self, interval: str | None = None) -> StreamingQuery:
        return self._start(self.arrivals, Schedule(self.checkpoint, interval))

    def work_off(self) -> StreamingQuery:
        query = self.start()
        query.awaitTermination()
        return query

    def crash_after(self, method_name: str, target_class: type = CatalogTable) -> None:
        """Run the query and fail it after the given method returns, before the batch commits."""
        with fail_after_call(target_class, method_name), pytest.raises(
            StreamingQueryException
        ):
            self.work_off()


@pytest.fixture
def loader(run, tmp_path) -> Feed:
    return Feed(
        tmp_path,
        lambda df, schedule: load_unexpired(run, df, "plays", JULY_EXPIRY, schedule),
    )


@pytest.fixture
def counter(run, tmp_path) -> Feed:
    return Feed(
        tmp_path,
        lambda df, schedule: count_expired(run, df, "late", JULY_EXPIRY, schedule),
    )


def make_loaded_plays_df(spark, loaded_at: str | None) -> DataFrame:
    return make_plays_df(spark).withColumn(
        "loaded_at", lit(loaded_at).cast("timestamp_ntz")
    )


@pytest.mark.parametrize("last_step", ["write", "publish"])
def test_replayed_batch_is_loaded_exactly_once(
    run, loader, stored_plays, layout, last_step
):
    table_before = run.table("plays")
    partitions = layout and table_before.partition_names()
    loader.deliver(make_plays_df(run.spark), make_plays_df(run.spark)).crash_after(
        last_step, Storage
    )
    loader.work_off()
    assert ids(run.read("plays")) == sorted(ALL_IDS + SURVIVING_IDS * 2)
    assert (run.table("plays"), layout and table_before.partition_names()) == (
        table_before,
        partitions,
    )


def test_purge_between_crash_and_restart_creates_no_duplicates(run, loader, layout):
    run.store("plays", make_plays_df(run.spark, [(9, FIRST)]), layout)
    loader.deliver(make_plays_df(run.spark)).crash_after("publish", Storage)
    purge_table(run, "plays", JULY_EXPIRY)
    loader.work_off()
    assert ids(run.read("plays")) == SURVIVING_IDS


def test_stopping_stream_mid_batch_releases_table_lock(run, loader):
    lock_acquired = Event()

    def block_publish(*args):
        lock_acquired.set()
        run.spark._jvm.java.lang.Thread.sleep(60_000)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "publish", block_publish)
        query = loader.deliver(make_plays_df(run.spark)).start()
        assert lock_acquired.wait(60)
        query.stop()
    assert [table.name for table in run.spark.catalog.listTables(run.database)] == [
        "plays"
    ]
    loader.work_off()
    assert ids(run.read("plays")) == SURVIVING_IDS


def test_table_can_be_purged_while_stream_is_active(run, loader):
    query = loader.deliver(
        make_plays_df(run.spark), make_plays_df(run.spark, [(9, FIRST)])
    ).start("0 seconds")
    try:
        query.processAllAvailable()
        assert purge_table(run, "plays", on_day("2016-07-14")).n_deleted == 2
        loader.deliver(make_plays_df(run.spark, [(6, None)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert ids(run.read("plays")) == [1, 5, 6]


def test_file_with_old_mtime_is_still_loaded(run, loader):
    loader.deliver(make_plays_df(run.spark)).work_off()
    mtimes_before = data_file_mtimes(loader.landing)
    loader.deliver(make_plays_df(run.spark, [(6, None)]))
    for path in data_file_mtimes(loader.landing).keys() - mtimes_before.keys():
        os.utime(path, (1, 1))
    loader.work_off()
    assert ids(run.read("plays")) == [*SURVIVING_IDS, 6]


def test_stream_rejects_table_with_mismatched_schema(run, loader):
    run.store("plays", make_plays_df(run.spark).drop("id"))
    with pytest.raises(InvalidArgument, match="has the columns"):
        loader.deliver(make_plays_df(run.spark)).start()


def test_replayed_and_late_rows_are_counted_exactly_once(run, counter):
    counter.deliver(make_loaded_plays_df(run.spark, "2030-01-01")).crash_after(
        "set_location"
    )
    counter.deliver(
        make_loaded_plays_df(run.spark, "2000-01-01"),
        make_loaded_plays_df(run.spark, None),
    ).work_off()
    max_loaded_at = datetime(2030, 1, 1)
    assert sorted(run.read("late").collect()) == [
        (FIRST, 6, max_loaded_at),
        (THIRD, 3, max_loaded_at),
    ]


def test_running_counts_limit_shuffle_partitions_and_retain_one_old_version(
    run, counter, configure
):
    configure("spark.sql.shuffle.partitions", "2000")
    query = counter.deliver(*[make_loaded_plays_df(run.spark, None)] * 3).work_off()
    assert query.lastProgress.stateOperators[0].numShufflePartitions <= 8
    assert run.spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert len(unused_folders(run.table("late"))) == 1


@pytest.fixture
def follower(run, tmp_path) -> Feed:
    return Feed(
        tmp_path,
        lambda log_df, schedule: follow_logs(
            run, log_df, "done", JULY_EXPIRY, schedule
        ),
    )


def test_progress_is_independent_of_arrival_order_and_replays(run, follower):
    log_df = make_log_df(
        run.spark,
        [make_finish_line("2016-07-13"), "a note", make_finish_line("2016-07-11")],
    )
    follower.deliver(log_df.filter("line_no > 1")).crash_after("add_partition")
    follower.work_off()
    follower.deliver(log_df.filter("line_no = 1")).crash_after("set_location")
    follower.work_off()
    progress_df = run.read("done").drop(SHARD_COLUMN)
    assert progress_df.collect() == [(1, "plays", 2, 3, date(2016, 7, 11), 2)]


def test_batch_rewrites_only_affected_shard(run, follower, configure):
    configure("spark.sql.shuffle.partitions", "20")
    log_df = make_log_df(run.spark, *[JULY_LOG] * 40)
    query = follower.deliver(log_df.filter("line_no < 3")).work_off()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 20
    files_before = files_of(run.read("done"))
    configure("spark.sql.shuffle.partitions", "3")
    follower.deliver(log_df.filter("line_no = 4 AND log_id = 7")).work_off()
    assert (
        len({parent_path(path) for path in files_before - files_of(run.read("done"))})
        == 1
    )
    finish_line_counts = sorted(
        run.read("done").select("log_id", "n_finish_lines").collect()
    )
    assert finish_line_counts == [
        (log_id, 1 + (log_id == 7)) for log_id in range(1, 41)
    ]


def test_long_running_streams_do_not_accumulate_folders(run, follower, tmp_path):
    follower.deliver(*[make_log_df(run.spark, JULY_LOG)] * 5).work_off()
    load = partial(load_unexpired, run, table="plays", expiry=JULY_EXPIRY)
    loader = Feed(tmp_path / "plays", lambda df, schedule: load(df, schedule=schedule))
    loader.deliver(*[make_plays_df(run.spark)] * 5).work_off()
    version_folder_entries = [
        run.storage.glob(run.table(name).versions_folder, "*")
        for name in ("done", "plays")
    ]
    assert list(map(len, version_folder_entries)) == [3, 2]


def test_service_skips_invalid_requests_and_processes_all_valid_ones(
    run, tmp_path, layout
):
    policy = Policy(("plays",), JULY_EXPIRY, default_table="plays")
    feed = Feed(
        tmp_path,
        lambda requests_df, schedule: serve_requests(
            run, requests_df, policy, schedule
        ),
    )
    requests = [(1, "2016-07-13", None), (2, "soon", "likes"), (3, None, "plays")]
    feed.deliver(
        *(create_small_df(run.spark, [request], REQUEST_SCHEMA) for request in requests)
    )
    with pytest.raises(InvalidArgument, match="no table plays"):
        feed.start()
    run.store("plays", make_plays_df(run.spark), layout)
    feed.crash_after("drop_partitions" if layout else "set_location")
    assert (ids(run.read("plays")), read_log_lines(run)) == ([1, 2, 2, 4, 4, 5], [])
    feed.work_off()
    assert (ids(run.read("plays")), read_log_lines(run)) == (
        SURVIVING_IDS,
        JULY_LOG[-3:] + JULY_LOG,
    )
