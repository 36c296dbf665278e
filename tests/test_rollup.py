"""Tests that monthly rollups count each deleted row exactly once across steps and restarts."""

from datetime import date

import pytest

from daysweep import (
    Expiry,
    InvalidArgument,
    PurgeStopped,
    purge_table,
    rolling_up,
    stop_at,
)
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from daysweep.sources.storage import files_of
from tests.helpers import (
    JULY_EXPIRY,
    SURVIVING_IDS,
    row_multiset,
    fail_after_call,
    ids,
    make_run_in_new_session,
    make_plays_df,
)

MONTH = date(2016, 7, 1)


def roll_up(run, expiry=JULY_EXPIRY, **options):
    rollup_hook = rolling_up(run, "plays", "summary", expiry, ["id"], {"total": "id"})
    return purge_table(run, "plays", expiry, keeper=rollup_hook, **options)


def read_summary(run) -> list[tuple]:
    return sorted(run.read("summary").collect())


def test_rollup_handles_restart_and_late_arriving_rows(run, stored_plays):
    with pytest.raises(PurgeStopped):
        roll_up(run, guard=stop_at(JULY_EXPIRY.start))
    roll_up(make_run_in_new_session(run))
    assert read_summary(run) == [(2, 2, 4, MONTH), (3, 1, 3, MONTH)]
    run.append("plays", make_plays_df(run.spark))
    roll_up(make_run_in_new_session(run), step_days=2)
    assert read_summary(run) == [(2, 4, 8, MONTH), (3, 2, 6, MONTH)]
    assert ids(run.read("plays")) == sorted(SURVIVING_IDS * 2)


def test_retry_after_merge_failure_does_not_double_count(run):
    df = make_plays_df(run.spark, [(1, date(2016, month, 20)) for month in (7, 8, 9)])
    run.store("plays", df)
    roll_up(run, Expiry())
    september_files = files_of(run.read("summary").filter("month_start = '2016-09-01'"))
    run.append("plays", df)
    with fail_after_call(CatalogTable, "set_location"), pytest.raises(ConnectionError):
        roll_up(run, JULY_EXPIRY.until("2016-09-01"))
    roll_up(make_run_in_new_session(run), JULY_EXPIRY.until("2016-09-01"))
    assert [
        row.n_rows for row in run.read("summary").orderBy("month_start").collect()
    ] == [2, 2, 1]
    assert september_files < files_of(run.read("summary"))


def test_rollup_handles_nulls_and_sums_beyond_64_bits(run):
    rows = [(None, JULY_EXPIRY.start), *[(2**62, JULY_EXPIRY.start)] * 4]
    run.store("plays", create_small_df(run.spark, rows, "id bigint, date_time date"))
    roll_up(run)
    assert row_multiset(run.read("summary")) == {
        (None, 1, None, MONTH): 1,
        (2**62, 4, 2**64, MONTH): 1,
    }


@pytest.mark.parametrize(
    ("name", "keys", "totals"),
    [
        ("plays", [], {}),
        ("summary", ["missing"], {}),
        ("summary", [], {"total": "date_time"}),
        ("summary", [], {"n_rows": "id"}),
    ],
)
def test_rejects_invalid_rollup_config(run, name, keys, totals):
    run.store("plays", make_plays_df(run.spark))
    with pytest.raises(InvalidArgument):
        rolling_up(run, "plays", name, JULY_EXPIRY, keys, totals)
