"""Tests for strict argument validation and date range arithmetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daysweep import STANDARD_POLICY, Expiry, InvalidArgument, Match, Policy, on_day
from daysweep.rules import check_table_name, parse_day

day_strategy = st.dates(date(2016, 1, 1), date(2016, 4, 1))


def test_standard_range():
    days = list(STANDARD_POLICY.expiry.days())
    assert (len(days), days[0], days[-1]) == (294, date(2016, 7, 11), date(2017, 4, 30))


@pytest.mark.parametrize(
    "value",
    # Synthetic malformed dates.
    [
        "",
        "20160711",
        "2016-7-11",
        "2016-W28-1",
        " 2016-07-11",
        "2016-07-11\n",
        "2016-07-11 00:00:00",
        "2017-02-29",
        "0000-01-01",
        "２０１６-０７-１１",
        "yesterday",
        None,
        20160711,
        datetime(2016, 7, 11),
    ],
)
def test_rejects_malformed_dates(value):
    with pytest.raises(InvalidArgument):
        parse_day(value)


# Synthetic unsafe names, including path traversal and SQL injection.
@pytest.mark.parametrize(
    "name", ["", "a b", "a.b", "../a", "a\n", "a`; DROP TABLE b", "é", None]
)
def test_rejects_unsafe_table_names(name):
    with pytest.raises(InvalidArgument):
        check_table_name(name)
    with pytest.raises(InvalidArgument):
        Policy((name,), Expiry())


@pytest.mark.parametrize(
    "setting", [{"match": "month"}, {"zone": "Mars/Base"}, {"zone": ""}]
)
def test_rejects_unknown_match_mode_or_time_zone(setting):
    with pytest.raises(InvalidArgument):
        Expiry(**setting)


def test_string_and_typed_arguments_create_equal_expiries():
    typed_expiry = Expiry(date(2016, 2, 28), date(2016, 3, 1), match=Match.DAY)
    assert Expiry("2016-02-28", "2016-03-01", match="day") == typed_expiry
    assert typed_expiry.n_days == 2


@pytest.mark.parametrize("start", ["2017-05-01", "2018-01-01"])
def test_start_on_or_after_the_end_is_an_empty_range(start):
    expiry = Expiry(start)
    assert (expiry.n_days, list(expiry.days()), list(expiry.steps(7))) == (
        0,
        [],
        [expiry],
    )


@given(
    day_strategy,
    day_strategy,
    st.none() | st.integers(1, 40),
    st.none() | st.frozensets(day_strategy),
)
def test_steps_cover_each_day_once_and_in_order(start, end, step_days, selected_days):
    expiry = Expiry(start, end, only=selected_days)
    steps = list(expiry.steps(step_days))
    assert [day for step in steps for day in step.days()] == list(expiry.days())
    assert steps[-1].end == end
    assert step_days is None or all(step.n_days <= step_days for step in steps)


def test_rejects_zero_step_days():
    with pytest.raises(InvalidArgument):
        list(Expiry().steps(0))


@given(st.frozensets(day_strategy))
def test_on_days_expires_exactly_the_selected_days(days):
    assert list(Expiry().on_days(days).days()) == sorted(days)


def test_consecutive_days_normalize_to_contiguous_range():
    assert Expiry().on_days(["2016-01-02", "2016-01-01"]) == Expiry(
        "2016-01-01", "2016-01-03"
    )
    assert on_day("2016-12-31") == Expiry("2016-12-31", "2017-01-01")
    with pytest.raises(InvalidArgument):
        on_day(date.max)


def test_covers_requires_superset_of_days_and_same_match_mode():
    week = Expiry("2016-07-11", "2016-07-18", zone="Europe/Berlin")
    non_contiguous = week.on_days(["2016-07-11", "2016-07-13"])
    rules = [week, non_contiguous, week.on_days([])]
    rules += [week.until("2016-07-12"), week.starting("2016-07-10")]
    for rule, other in product(rules, rules):
        assert rule.covers(other) == (set(rule.days()) >= set(other.days()))
        assert Expiry(**json.loads(json.dumps(rule.as_plain()))) == rule
    assert not week.covers(replace(week, match="day"))
