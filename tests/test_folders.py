"""Tests for retention on path-based datasets and raw exports."""

from datetime import date

import pytest
from pyspark.sql.functions import col, get, lit

from daysweep import CountMismatch, Expiry, InvalidArgument, purge_exports, purge_folder
from daysweep.jobs import folders
from daysweep.sources.datasets import create_small_df
from tests.helpers import (
    JULY_EXPIRY,
    SURVIVING_IDS,
    data_file_mtimes,
    fail_first_task_attempts,
    ids,
    make_plays_df,
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    make_plays_df(spark).write.parquet(str(tmp_path / "source"))
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_copies_retained_rows_without_modifying_source(spark, source, target, tmp_path):
    original_mtimes = data_file_mtimes(source)
    assert purge_folder(spark, source, target, JULY_EXPIRY) == (4, 3, 0)
    assert ids(spark.read.parquet(target)) == SURVIVING_IDS
    assert spark.read.parquet(target).schema == spark.read.parquet(source).schema
    assert data_file_mtimes(source) == original_mtimes
    assert (tmp_path / "target" / "_SUCCESS").exists()
    assert {path.name for path in tmp_path.iterdir()} == {"source", "target"}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_preserves_partition_folder_names(spark, tmp_path, target, file_format):
    source = str(tmp_path / "source [old]")
    writer = (
        make_plays_df(spark).withColumn("shelf", lit("007")).write.format(file_format)
    )
    writer.partitionBy("shelf", "date_time").save(source)
    purge_folder(spark, source, target, JULY_EXPIRY, file_format)
    assert {
        str(path.parent.relative_to(target)) for path in data_file_mtimes(target)
    } == {
        f"shelf=007/date_time={day}"
        for day in ("2016-07-10", "2016-07-14", "__HIVE_DEFAULT_PARTITION__")
    }


def test_retains_rows_in_non_partition_subfolders(spark, source, target):
    make_plays_df(spark).write.parquet(f"{source}/second/batch")
    assert purge_folder(spark, source, target, JULY_EXPIRY) == (8, 6, 0)
    assert ids(spark.read.parquet(target)) == sorted(SURVIVING_IDS * 2)


@pytest.mark.parametrize("stray", ["", "plain", "shelf=1/plain", "other=1"])
def test_rejects_inconsistent_partition_layout(spark, tmp_path, target, stray):
    for subfolder in ("shelf=1", stray):
        make_plays_df(spark).write.mode("append").parquet(
            str(tmp_path / "source" / subfolder)
        )
    with pytest.raises(InvalidArgument, match="no single pattern"):
        purge_folder(spark, str(tmp_path / "source"), target, JULY_EXPIRY)
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_merges_schemas_across_files(spark, source, target):
    make_plays_df(spark, [(6, None)]).withColumn("note", lit("new")).write.mode(
        "append"
    ).parquet(source)
    purge_folder(spark, source, target, JULY_EXPIRY)
    assert ids(spark.read.parquet(target).filter("note = 'new'")) == [6]


def test_empty_output_preserves_schema(spark, tmp_path, target):
    make_plays_df(spark, [(1, JULY_EXPIRY.start)]).write.partitionBy(
        "date_time"
    ).parquet(str(tmp_path / "days"))
    purge_folder(spark, str(tmp_path / "days"), target, JULY_EXPIRY)
    result_df = spark.read.parquet(target)
    assert (result_df.columns, result_df.count()) == (["id", "date_time"], 0)


@pytest.mark.parametrize(
    "spelling", ["{}", "file:{}/", "{}/../source", "{}/inner", "{}/.."]
)
def test_rejects_target_overlapping_source(spark, source, spelling):
    with pytest.raises(InvalidArgument, match="must lie apart"):
        purge_folder(spark, source, spelling.format(source), JULY_EXPIRY)


def test_invalid_arguments_create_no_output(spark, source, target, tmp_path):
    (tmp_path / "taken").mkdir()
    for arguments in (
        (source, target, Expiry(column="missing")),
        (source, target, Expiry(column="id")),
        (source, target, JULY_EXPIRY, "csv"),
        (source, str(tmp_path / "taken"), JULY_EXPIRY),
        (str(tmp_path / "missing"), target, JULY_EXPIRY),
        (str(tmp_path / "taken"), target, JULY_EXPIRY),
    ):
        with pytest.raises(InvalidArgument):
            purge_folder(spark, *arguments)
    assert {path.name for path in tmp_path.iterdir()} == {"source", "taken"}


def test_incomplete_copy_is_not_published(spark, source, target, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "surviving_rows", lambda df, expiry: df.limit(1))
    with pytest.raises(CountMismatch):
        purge_folder(spark, source, target, JULY_EXPIRY)
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def make_export_df(spark, *lines):
    return create_small_df(
        spark, list(enumerate(lines, start=1)), "line_no bigint, line string"
    )


KEPT_LINE = "1\t2\t2016-07-10\t3\t4"
EXPIRED_LINE = "1\t2\t2016-07-11\t3\t4"

# Synthetic test data, intentionally malformed.
MALFORMED_LINES = [
    "",
    "user_id\talbum_id\tdate_time\tplay_count\tplay_seconds",
    "1,2,2016-07-11,3,4",
    "1\t2\t2016-07-11\t3",
    EXPIRED_LINE + "\t",
    EXPIRED_LINE + "\r",
    EXPIRED_LINE + "\n",
    " " + EXPIRED_LINE,
    "+" + EXPIRED_LINE,
    "1.0\t2\t2016-07-11\t3\t4",
    "null\t2\t2016-07-11\t3\t4",
    "\t2\t2016-07-11\t3\t4",
    "１\t2\t2016-07-11\t3\t4",
    "1234567890123456789\t2\t2016-07-11\t3\t4",
    "1\t2\t2016-7-11\t3\t4",
    "1\t2\t2016-02-30\t3\t4",
    "1\t2\t0000-01-01\t3\t4",
    None,
]


def test_each_line_is_kept_dropped_or_quarantined(spark, target):
    edge_case_line = "NULL\t-999999999999999999\tNULL\t007\t-0"
    export_df = make_export_df(
        spark, KEPT_LINE, KEPT_LINE, edge_case_line, EXPIRED_LINE, *MALFORMED_LINES
    )
    assert purge_exports(export_df, target, JULY_EXPIRY) == (3, 1, len(MALFORMED_LINES))
    assert sorted(spark.read.parquet(target).collect()) == [
        (1, None, 1, 2, date(2016, 7, 10), 3, 4, "kept"),
        (2, None, 1, 2, date(2016, 7, 10), 3, 4, "kept"),
        (3, None, None, -999999999999999999, None, 7, 0, "kept"),
        *(
            (n, line, *[None] * 5, "quarantined")
            for n, line in enumerate(MALFORMED_LINES, 5)
        ),
    ]


@pytest.mark.parametrize("lines", [[], [EXPIRED_LINE]])
def test_empty_export_output_is_readable(spark, target, lines):
    assert purge_exports(make_export_df(spark, *lines), target, JULY_EXPIRY) == (
        0,
        len(lines),
        0,
    )
    assert spark.read.parquet(target).select("status", "play_seconds").isEmpty()


def test_supports_custom_export_schema(spark, target):
    export_df = make_export_df(
        spark, "2016-07-11\tgone", "2016-07-10\t", "NULL\t kept "
    )
    purge_exports(
        export_df, target, JULY_EXPIRY, {"date_time": "date", "a.note": "string"}
    )
    assert sorted(row["a.note"] for row in spark.read.parquet(target).collect()) == [
        "",
        " kept ",
    ]
    for invalid_fields in ({"x": "double"}, {"Status": "string"}, {"line": "string"}):
        with pytest.raises(InvalidArgument):
            purge_exports(
                export_df,
                f"{target}_2",
                JULY_EXPIRY,
                {"date_time": "date", **invalid_fields},
            )


def test_task_retries_do_not_double_count_lines(spark, target):
    line_expr = get(lit([KEPT_LINE, EXPIRED_LINE, ""]), (col("id") % 3).cast("int"))
    export_df = spark.range(60_000, numPartitions=2).withColumn("line", line_expr)
    assert purge_exports(fail_first_task_attempts(export_df), target, JULY_EXPIRY) == (
        20_000,
        20_000,
        20_000,
    )
