"""Tests for the CLI, run in-process with the test Spark session."""

from collections.abc import Callable
from datetime import date, datetime

import pytest

from daysweep.cli import DONE, FAILED, REFUSED, STOPPED, main
from daysweep.operators.requests import REQUEST_SCHEMA
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.datasets import create_small_df
from tests.helpers import (
    ALL_IDS,
    EXPIRED_IDS,
    JULY_LOG,
    SURVIVING_IDS,
    data_file_mtimes,
    make_dates_df,
    ids,
    read_log_lines,
    make_plays_df,
)

JULY_ARGS = "2016-07-11 plays --end 2016-07-14"


@pytest.fixture
def cli(run, tmp_path) -> Callable[[str], int]:
    """Return a CLI runner that replaces {db}, {log} and {tmp} with per-test values."""
    placeholders = {
        "db": f"--database {run.database}",
        "log": f"--log {run.log_path}",
        "tmp": tmp_path,
    }
    return lambda command: main(command.format(**placeholders).split())


@pytest.fixture
def table(run) -> CatalogTable:
    return run.store("plays", make_plays_df(run.spark))


def test_purge_with_default_arguments(run, cli, capsys):
    original_location = run.store(
        "user_album_play_day", make_plays_df(run.spark)
    ).location
    assert cli("purge {db} {log}") == DONE
    assert (ids(run.read("user_album_play_day")), len(read_log_lines(run))) == (
        [1, 5],
        589,
    )
    summary, unused_folder_message = capsys.readouterr().out.splitlines()
    assert "5 rows deleted on 294 days" in summary
    assert unused_folder_message.endswith(original_location)
    assert cli("unused user_album_play_day {db}") == DONE
    assert capsys.readouterr().out == f"{original_location}\n"


@pytest.mark.parametrize(
    ("arguments", "exit_code"),
    [
        ("yesterday plays", REFUSED),
        ("2016-07-11 missing", REFUSED),
        (f"{JULY_ARGS} --zone Nowhere", REFUSED),
        (f"{JULY_ARGS} --keep-days 3", REFUSED),
        (f"{JULY_ARGS} --resume", REFUSED),
        ("--table plays --keep-days 5 --today 2016-10-01 --end 2016-07-05", REFUSED),
        ("--table plays --keep-days 5 --today 2016-10-01 --match exact", REFUSED),
        (f"{JULY_ARGS} --totals id", REFUSED),
        (f"{JULY_ARGS} --today 2016-07-20", REFUSED),
        (f"{JULY_ARGS} --column id --archive archive", REFUSED),
        (f"{JULY_ARGS} --time-limit 0", STOPPED),
    ],
)
def test_rejected_or_stopped_run_has_no_side_effects(
    run, cli, table, arguments, exit_code
):
    assert cli("purge {db} {log} " + arguments) == exit_code
    assert (ids(table.read()), read_log_lines(run)) == (ALL_IDS, [])
    assert not run.spark.catalog.tableExists(f"{run.database}.archive")


def test_purge_fails_until_table_is_unlocked(run, cli, table):
    with run.lock(table):
        assert cli("purge {db} {log} --lock-wait 0 " + JULY_ARGS) == FAILED
        assert cli("unlock plays {db}") == DONE
        assert cli("purge {db} {log} --archive archive " + JULY_ARGS) == DONE
    assert (ids(table.read()), ids(run.read("archive"))) == (SURVIVING_IDS, EXPIRED_IDS)


def test_keep_days_retains_latest_days(run, cli):
    rows = [(n, date(2016, 7, n), datetime(2016, 7, n, 12)) for n in range(1, 6)]
    run.store(
        "plays",
        create_small_df(run.spark, rows, "id int, played date, seen timestamp_ntz"),
    )
    retention_args = "--table plays --keep-days 2 --column played --clock-column seen"
    assert cli("purge {db} {log} " + retention_args) == DONE
    assert ids(run.read("plays")) == [3, 4, 5]
    assert cli("purge {db} {log} --today 2016-07-06 " + retention_args) == DONE
    assert ids(run.read("plays")) == [4, 5]


@pytest.mark.parametrize(
    ("report", "n_rows"),
    [("days", 3), ("rows", 1), ("partitions", 1), ("gap", 3), ("texts", 2)],
)
def test_preview_writes_report_without_deleting_rows(
    run, cli, tmp_path, report, n_rows
):
    table = run.store(
        "plays", make_dates_df(run.spark, ["2016-07-11", "2016-7-12", None], "string")
    )
    assert (
        cli("preview {db} --output {tmp}/report " + f"--show {report} {JULY_ARGS}")
        == DONE
    )
    assert run.spark.read.parquet(str(tmp_path / "report")).count() == n_rows
    assert table.read().count() == 3


def test_resumes_and_repairs_from_imported_text_log(run, cli, table, tmp_path, capsys):
    (tmp_path / "old.log").write_text("".join(f"{line}\n" for line in JULY_LOG[:3]))
    assert cli("import-log {log} {tmp}/old.log") == DONE
    assert cli("log {log} --show resume") == cli("audit plays {db} {log}") == DONE
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|plays|2016-07-12|293|293|" in stdout
    assert "|2016-07-11|1|2|" in stdout

    assert cli("purge {db} {log} --resume --table plays --end 2016-07-14") == DONE
    assert ids(table.read()) == [1, 2, 2, 4, 4, 5]
    assert cli("export-log {log} {tmp}/text") == DONE
    exported_log = "".join(
        path.read_text() for path in sorted(data_file_mtimes(tmp_path / "text"))
    )
    assert exported_log.splitlines() == JULY_LOG[:3] + JULY_LOG[2:]

    assert cli("purge {db} {log} --table plays --repair") == DONE
    assert ids(table.read()) == SURVIVING_IDS


def test_purge_tables_reads_rules_from_toml(run, cli, table, tmp_path):
    rule = "[plays]\nstart = 2016-07-11\nend = 2016-07-14\n"
    # The misspelled key and the truncated file are intentional test inputs.
    for text, exit_code in (
        (rule + "colum = 'x'", REFUSED),
        ("[plays", REFUSED),
        (rule, DONE),
    ):
        (tmp_path / "rules.toml").write_text(text)
        assert cli("purge-tables {db} {log} {tmp}/rules.toml") == exit_code
    assert (ids(table.read()), read_log_lines(run)) == (SURVIVING_IDS, JULY_LOG)


@pytest.mark.parametrize("as_stream", ["", "--checkpoint {tmp}/checkpoint"])
def test_purge_requests_processes_queue(run, cli, table, tmp_path, as_stream):
    requests_df = create_small_df(
        run.spark, [(1, "", "plays"), (2, "", "likes")], REQUEST_SCHEMA
    )
    requests_df.write.parquet(str(tmp_path / "queue"))
    command = "purge-requests {tmp}/queue {db} {log} --tables plays --end 2016-07-14 "
    assert cli(command + as_stream) == DONE
    assert (ids(table.read()), read_log_lines(run)) == (SURVIVING_IDS, JULY_LOG)


def test_large_queue_report_is_not_truncated(run, cli, table, tmp_path, capsys):
    requests = [(request_id, "2016-07-13", "plays") for request_id in range(500)]
    create_small_df(run.spark, requests, REQUEST_SCHEMA).write.parquet(
        str(tmp_path / "queue")
    )
    command = (
        "purge-requests {tmp}/queue {db} {log} --tables plays likes --end 2016-07-14"
    )
    assert (cli(command + " --output {tmp}/queue"), ids(table.read())) == (
        REFUSED,
        ALL_IDS,
    )
    assert cli(command) == DONE
    assert capsys.readouterr().out.count("|true") == 500


def test_purge_with_monthly_rollup_and_write_ahead_log(run, cli, table):
    assert (
        cli("purge {db} {log} " + JULY_ARGS + " --log-ahead --rollup sums --totals id")
        == DONE
    )
    assert run.read("sums").collect() == [(3, 7, date(2016, 7, 1))]
    assert (ids(table.read()), read_log_lines(run)) == (SURVIVING_IDS, JULY_LOG)


def test_folder_is_listed_as_unused_only_after_recovery(run, cli, table, capsys):
    assert cli("purge {db} {log} " + JULY_ARGS) == DONE
    make_plays_df(run.spark, [(6, None)]).write.mode("append").parquet(table.location)
    capsys.readouterr()
    for command in (
        "unused plays {db}",
        "recover plays {db} {log}",
        "unused plays {db}",
    ):
        assert cli(command) == DONE
    assert capsys.readouterr().out.splitlines() == [
        "plays: 1 rows recovered",
        table.location,
    ]


def test_purge_folder_and_purge_exports_commands(spark, cli, tmp_path, capsys):
    make_plays_df(spark).write.orc(str(tmp_path / "plays"))
    (tmp_path / "plays.tsv").write_text(
        "1\t2\t2016-07-10\t3\t4\n1\t2\t2016-07-11\t3\t4\nheader\n"
    )
    assert (
        cli("purge-folder {tmp}/plays {tmp}/purged --format orc --end 2016-07-14")
        == DONE
    )
    assert cli("purge-exports {tmp}/plays.tsv {tmp}/typed") == DONE
    assert ids(spark.read.orc(str(tmp_path / "purged"))) == SURVIVING_IDS
    assert capsys.readouterr().out.splitlines() == [
        "4 rows kept, 3 left out",
        "1 lines kept, 1 dropped, 1 quarantined",
    ]
