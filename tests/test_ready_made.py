"""Tests that compare each built-in query with its reference SQL, executed in DuckDB."""

import pytest

from daysweep.plans import drills, logs, previews, rehearsals, requests
from tests.compare import assert_same_as_sql, connect

REFERENCE_SQL = {
    drills.purge_restart_after_stop: drills.STOP_AND_RESTART_SQL,
    drills.purge_retry_after_failure: drills.FAILURE_AND_RETRY_SQL,
    drills.purge_with_archive: drills.TABLE_AND_ARCHIVE_SQL,
    drills.purge_with_write_ahead_log: drills.DAYS_AFTER_KILL_SQL,
    logs.append_progress_log: logs.EXTENDED_LOG_SQL,
    logs.audit_finished_days: logs.ROWS_ON_FINISHED_DAYS_SQL,
    logs.export_text_log: logs.CONCATENATED_LOG_SQL,
    logs.log_finished_ranges: logs.FINISHED_RANGES_SQL,
    logs.log_resume_days: logs.RESUME_DAYS_SQL,
    logs.log_interrupted_days: logs.INTERRUPTED_DAYS_SQL,
    logs.parse_progress_log: logs.PARSED_LOG_SQL,
    previews.delete_one_day: previews.PLAYS_WITHOUT_ONE_DAY_SQL,
    previews.deleted_counts_by_day: previews.SHIPMENTS_PER_DAY_SQL,
    previews.preview_match_mode_diff: previews.MATCH_MODE_DIFF_SQL,
    previews.preview_deleted_rows: previews.EXPIRED_PLAYS_SQL,
    previews.preview_partition_changes: previews.MONTH_CHANGES_SQL,
    previews.surviving_instant_exact: previews.PURCHASES_WITHOUT_MIDNIGHTS_SQL,
    previews.surviving_instant_whole_day: previews.PURCHASES_WITHOUT_DAYS_SQL,
    previews.surviving_text_exact: previews.SEARCHES_WITHOUT_EXACT_DAYS_SQL,
    previews.surviving_text_whole_day: previews.SEARCHES_WITHOUT_PARSED_DAYS_SQL,
    previews.surviving_timestamp_exact: previews.EVENTS_WITHOUT_MIDNIGHTS_SQL,
    previews.surviving_timestamp_whole_day: previews.EVENTS_WITHOUT_DAYS_SQL,
    previews.preview_unmatched_date_strings: previews.UNMATCHED_DATE_STRINGS_SQL,
    rehearsals.purge_and_vacuum: rehearsals.SURVIVORS_PER_DAY_SQL,
    rehearsals.purge_audited_days: rehearsals.ROWS_AFTER_REPAIR_SQL,
    rehearsals.purge_day_by_day: rehearsals.DAILY_LEDGER_SQL,
    rehearsals.purge_day_partitioned_table: rehearsals.DAY_PARTITIONS_SQL,
    rehearsals.purge_default_run: rehearsals.PLAYS_AFTER_STANDARD_RUN_SQL,
    rehearsals.purge_export_lines: rehearsals.CLASSIFIED_EXPORT_LINES_SQL,
    rehearsals.purge_from_start_day: rehearsals.PLAYS_AFTER_LATER_START_SQL,
    rehearsals.purge_many_tables: rehearsals.RECONCILED_TABLES_SQL,
    rehearsals.purge_month_partitioned_table: rehearsals.MONTH_PARTITIONS_SQL,
    rehearsals.purge_named_table: rehearsals.ROWS_PER_TABLE_AND_DAY_SQL,
    rehearsals.purge_request_batch: rehearsals.DELETED_PER_REQUEST_SQL,
    rehearsals.purge_resume_from_log: rehearsals.ROWS_AFTER_RESUMING_SQL,
    rehearsals.purge_rolling_window: rehearsals.RECENT_PLAYS_SQL,
    rehearsals.purge_shipments_folder: rehearsals.SURVIVING_SHIPMENTS_SQL,
    requests.progress_log_lines: requests.REQUEST_LOGS_SQL,
    requests.request_day_spine: requests.REQUEST_DAYS_SQL,
    requests.resolve_run_arguments: requests.REQUEST_STATUS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, test_data, query):
    data_dir = test_data / "sf0.01"
    original_conf = spark.conf.getAll
    assert_same_as_sql(query(spark, str(data_dir)), REFERENCE_SQL[query], data_dir)
    assert spark.conf.getAll == original_conf


def test_estimated_impact_is_within_five_percent(spark, test_data):
    data_dir = test_data / "sf0.1"
    with connect(data_dir) as connection:
        exact_rows = connection.sql(previews.EXACT_IMPACT_SQL).fetchall()
    exact_by_month = {month: counts for month, *counts in exact_rows}
    estimates = previews.estimate_purge_impact(spark, str(data_dir)).collect()
    assert len(estimates) == len(exact_by_month)
    for month, n_rows, *distinct_counts in estimates:
        assert n_rows == exact_by_month[month][0]
        assert distinct_counts == pytest.approx(
            exact_by_month[month][1:], rel=0.05, abs=2
        )
