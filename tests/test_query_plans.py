"""Query plan tests for scalability: predicate pushdown, column pruning and minimal shuffles."""

import re

import pytest

from daysweep.plans import logs, previews
from daysweep.sources.text import read_lines


@pytest.fixture
def plan(spark, test_data, explain):
    return lambda query: explain(query(spark, str(test_data / "sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        previews.delete_one_day,
        previews.preview_deleted_rows,
        previews.surviving_timestamp_exact,
        previews.surviving_timestamp_whole_day,
        previews.surviving_instant_exact,
        previews.surviving_instant_whole_day,
        previews.surviving_text_exact,
        previews.surviving_text_whole_day,
        logs.parse_progress_log,
    ],
)
def test_row_level_queries_scan_once_without_shuffles_joins_or_python_udfs(plan, query):
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        previews.delete_one_day,
        previews.preview_deleted_rows,
        previews.deleted_counts_by_day,
        previews.estimate_purge_impact,
        previews.surviving_timestamp_whole_day,
        previews.surviving_instant_whole_day,
    ],
)
def test_date_range_filter_is_pushed_down(plan, query):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan(query))[1]
    assert "GreaterThanOrEqual" in pushed_filters
    assert "LessThan" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        previews.deleted_counts_by_day,
        previews.preview_match_mode_diff,
        previews.preview_partition_changes,
        previews.preview_unmatched_date_strings,
        logs.audit_finished_days,
        logs.log_finished_ranges,
    ],
)
def test_aggregations_read_one_column_per_table(plan, query):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(query))
    assert schemas
    assert all("," not in schema for schema in schemas)


@pytest.mark.parametrize(
    "query",
    [
        previews.deleted_counts_by_day,
        previews.estimate_purge_impact,
        previews.preview_match_mode_diff,
        previews.preview_partition_changes,
        previews.preview_unmatched_date_strings,
        logs.audit_finished_days,
        logs.log_finished_ranges,
        logs.log_resume_days,
        logs.log_interrupted_days,
    ],
)
def test_rows_are_aggregated_before_first_shuffle(plan, query):
    *fragments_above_scans, _ = plan(query).split("FileScan")
    assert fragments_above_scans
    assert all(
        "HashAggregate" in fragment.split("Exchange")[-1]
        for fragment in fragments_above_scans
    )


def test_line_numbering_avoids_hash_shuffle(spark, explain, tmp_path):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    assert "hashpartitioning" not in explain(read_lines(spark, str(tmp_path)))
