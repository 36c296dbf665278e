"""Tests for which rows a purge retains, by date column type and match mode."""

from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daysweep import (
    Expiry,
    InvalidArgument,
    Match,
    delete_day,
    deleted_rows,
    surviving_rows,
)
from tests.helpers import (
    JULY_EXPIRY,
    SURVIVING_IDS,
    row_multiset,
    make_dates_df,
    ids,
    make_plays_df,
)

BOTH = {Match.EXACT, Match.DAY}
DAY_ONLY = {Match.DAY}
NEITHER = set()

# For each SQL type, map each value to the match modes that delete it under the standard range.
# The malformed strings are synthetic test data.
CASES = {
    "date": {
        "2016-07-10": NEITHER,
        "2016-07-11": BOTH,
        "2017-04-30": BOTH,
        "2017-05-01": NEITHER,
        "0001-01-01": NEITHER,
        "9999-12-31": NEITHER,
        None: NEITHER,
    },
    "timestamp_ntz": {
        "2016-07-10 00:00:00": NEITHER,
        "2016-07-10 23:59:59.999999": NEITHER,
        "2016-07-11 00:00:00": BOTH,
        "2016-07-11 00:00:00.000001": DAY_ONLY,
        "2017-03-12 02:30:00": DAY_ONLY,
        "2017-04-30 00:00:00": BOTH,
        "2017-04-30 23:59:59.999999": DAY_ONLY,
        "2017-05-01 00:00:00": NEITHER,
        None: NEITHER,
    },
    "timestamp": {
        "2016-07-10 21:59:59.999999Z": NEITHER,
        "2016-07-10 22:00:00Z": BOTH,
        "2016-07-10 22:00:00.000001Z": DAY_ONLY,
        "2016-07-11 00:00:00Z": DAY_ONLY,
        "2016-11-30 22:00:00Z": DAY_ONLY,
        "2016-11-30 23:00:00Z": BOTH,
        "2017-04-30 21:59:59.999999Z": DAY_ONLY,
        "2017-04-30 22:00:00Z": NEITHER,
        None: NEITHER,
    },
    "string": {
        "2016-07-11": BOTH,
        "2017-04-30": BOTH,
        "2016-7-11": DAY_ONLY,
        "2016-8-1": DAY_ONLY,
        " 2016-07-11": DAY_ONLY,
        "2016-07-11 ": DAY_ONLY,
        "2016-07-11\n": DAY_ONLY,
        "\t2016-07-11\r\n": DAY_ONLY,
        "2016-07-11 00:00:00": DAY_ONLY,
        "2016-07-11T": DAY_ONLY,
        "2016-07-11T01:00:00+08:00": DAY_ONLY,
        "2016-07-11 any\nthing": DAY_ONLY,
        "2016-07-10": NEITHER,
        "2017-05-01": NEITHER,
        "2016-09-31": NEITHER,
        "2016-08": NEITHER,
        "2017": NEITHER,
        "20160711": NEITHER,
        "2016/07/11": NEITHER,
        "+2016-07-11": NEITHER,
        "2016-07-111": NEITHER,
        "2016-07-11x": NEITHER,
        "2016-07-11t01:00": NEITHER,
        "2016-07-11\t01:00": NEITHER,
        "2016-07-11\N{NO-BREAK SPACE}": NEITHER,
        "\f2016-07-11": NEITHER,
        "２０１６-０７-１１": NEITHER,
        "": NEITHER,
        None: NEITHER,
    },
}
CASES["string collate utf8_lcase_rtrim"] = CASES["string"]


def written(df) -> set:
    return {row.written for row in df.select("written").collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("match", Match)
@pytest.mark.parametrize("sql_type", CASES)
def test_each_value_is_either_deleted_or_kept(
    spark, configure, tmp_path, sql_type, match, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CASES[sql_type]
    make_dates_df(spark, list(cases), sql_type).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    expiry = Expiry(match=match, zone="Europe/Berlin")
    expired = {value for value, match_modes in cases.items() if match in match_modes}
    assert written(deleted_rows(df, expiry)) == expired
    assert written(surviving_rows(df, expiry)) == set(cases) - expired


@pytest.mark.parametrize("match", Match)
@pytest.mark.parametrize(
    ("zone", "first_day", "n_days"),
    [
        pytest.param("Europe/Berlin", date(2016, 10, 30), 1, id="25 hours"),
        pytest.param("Europe/Berlin", date(2017, 3, 26), 1, id="23 hours"),
        pytest.param(
            "Asia/Kathmandu", date(2016, 11, 6), 4, id="the session's clocks change"
        ),
        pytest.param("America/Sao_Paulo", date(2016, 10, 16), 3, id="no midnight"),
        pytest.param("America/Havana", date(2016, 11, 6), 1, id="two midnights"),
        pytest.param(
            "America/St_Johns", date(2010, 11, 7), 1, id="back across midnight"
        ),
        pytest.param("Pacific/Apia", date(2011, 12, 30), 4, id="a skipped day"),
        pytest.param("Asia/Tokyo", date(1969, 12, 29), 4, id="before 1970"),
    ],
)
def test_matches_timestamps_in_configured_time_zone(
    spark, zone, first_day, n_days, match
):
    expiry = Expiry(
        first_day, first_day + timedelta(days=n_days), match=match, zone=zone
    )
    origin = datetime.combine(first_day, time(), UTC) - timedelta(days=2)
    instants = [
        origin + timedelta(minutes=15 * step) for step in range(96 * (n_days + 4))
    ]

    def is_expired(instant: datetime) -> bool:
        local_dt = instant.astimezone(ZoneInfo(zone))
        time_matches = match is Match.DAY or local_dt.time() == time()
        return time_matches and expiry.start <= local_dt.date() < expiry.end

    df = make_dates_df(
        spark, [instant.isoformat() for instant in instants], "timestamp"
    )
    assert written(deleted_rows(df, expiry)) == {
        t.isoformat() for t in instants if is_expired(t)
    }
    unexpired = {t.isoformat() for t in instants if not is_expired(t)}
    assert written(surviving_rows(df, expiry)) == unexpired


def test_defaults_to_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    df = make_dates_df(
        spark, ["2016-07-10 15:00:00Z", "2016-07-11 00:00:00Z"], "timestamp"
    )
    assert written(deleted_rows(df, JULY_EXPIRY)) == {"2016-07-10 15:00:00Z"}


@pytest.mark.parametrize("match", Match)
@pytest.mark.parametrize("sql_type", ["date", "timestamp_ntz", "timestamp", "string"])
def test_non_contiguous_expiry_deletes_only_selected_days(spark, sql_type, match):
    days = [f"2016-07-{day}" for day in range(10, 20)]
    df = make_dates_df(spark, [*days, None], sql_type)
    selected_days = {"2016-07-11", "2016-07-14", "2016-07-18"}
    expiry = Expiry(match=match).on_days(selected_days)
    assert written(deleted_rows(df, expiry)) == selected_days
    assert written(surviving_rows(df, expiry)) == {*days, None} - selected_days


day_strategy = st.dates(date(2016, 2, 26), date(2016, 3, 4))
date_string_strategy = st.none() | st.builds(
    "{}{}".format, day_strategy, st.sampled_from(["", " 12:00:00"])
)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(date_string_strategy, max_size=30),
    st.lists(day_strategy, min_size=3, max_size=3).map(sorted),
    st.sampled_from(["date", "timestamp_ntz", "timestamp", "string"]),
    st.sampled_from(Match),
)
def test_purge_accounts_for_all_rows_and_is_idempotent_and_composable(
    spark, values, bounds, sql_type, match
):
    df = make_dates_df(spark, values, sql_type)
    start, middle, end = bounds
    full_range = Expiry(start, end, match=match)
    early_range = full_range.until(middle)
    late_range = full_range.starting(middle)
    expected_rows = row_multiset(surviving_rows(df, full_range))

    assert expected_rows + row_multiset(deleted_rows(df, full_range)) == row_multiset(
        df
    )
    for ranges in (
        [full_range, full_range],
        [early_range, late_range],
        [late_range, early_range],
    ):
        assert row_multiset(reduce(surviving_rows, ranges, df)) == expected_rows
    purged_by_day_df = reduce(
        lambda acc, day: delete_day(acc, day, match=match), full_range.days(), df
    )
    assert row_multiset(purged_by_day_df) == expected_rows


@pytest.mark.parametrize("start", ["2016-07-14", "2016-08-01"])
def test_empty_range_deletes_nothing(spark, start):
    assert row_multiset(
        surviving_rows(make_plays_df(spark), JULY_EXPIRY.starting(start))
    ) == row_multiset(make_plays_df(spark))
    assert (
        row_multiset(deleted_rows(make_plays_df(spark), JULY_EXPIRY.starting(start)))
        == Counter()
    )


@pytest.mark.parametrize(
    ("name", "asked"), [("a.b `c`", "a.b `c`"), ("Played", "PLAYED")]
)
def test_resolves_column_names_with_special_characters_or_different_case(
    spark, name, asked
):
    df = make_plays_df(spark).select("id", col("date_time").alias(name))
    surviving_df = surviving_rows(df, Expiry(JULY_EXPIRY.start, JULY_EXPIRY.end, asked))
    assert (surviving_df.schema, ids(surviving_df)) == (df.schema, SURVIVING_IDS)


@pytest.mark.parametrize("name", ["missing", "id"])
@pytest.mark.parametrize("end", ["2016-07-11", "2016-07-14"])
def test_rejects_invalid_column_even_for_empty_range(spark, name, end):
    with pytest.raises(InvalidArgument, match=name):
        surviving_rows(make_plays_df(spark), Expiry("2016-07-11", end, name))
