"""Tests for reading and writing plain text files."""

import gzip
from pathlib import Path

import pytest

from daysweep import InvalidArgument
from daysweep.sources.log import read_text_logs, write_text_log
from daysweep.sources.text import read_lines
from tests.helpers import JULY_LOG, data_file_mtimes, make_log_df

# Synthetic lines covering empty, whitespace, non-ASCII and duplicate values.
EDGE_CASE_LINES = ["", " padded ", "ends in a return\r", "\ttabbed", "día", "día", ""]


@pytest.fixture
def texts(tmp_path, configure) -> dict[str, list[str]]:
    """Write a multi-partition file, an edge-case file, a gzipped file and an empty file."""
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines_by_file = {
        "a.log": [f"line {n}" for n in range(1500)],
        "b.log": EDGE_CASE_LINES,
        "c.log.gz": ["x", "y"],
    }
    for name, lines in lines_by_file.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "empty.log").touch()
    return lines_by_file


def test_lines_are_numbered_within_each_file(spark, tmp_path, texts):
    rows = sorted(read_lines(spark, str(tmp_path)).collect())
    assert [(Path(file).name, line_no, line) for file, line_no, line in rows] == [
        (name, *numbered_line)
        for name, lines in texts.items()
        for numbered_line in enumerate(lines, start=1)
    ]


def test_as_one_text_numbers_lines_consecutively_across_files(spark, tmp_path, texts):
    lines_df = read_lines(spark, str(tmp_path), as_one_text=True).select(
        "line_no", "line"
    )
    expected_lines = [line for lines in texts.values() for line in lines]
    assert sorted(lines_df.collect()) == list(enumerate(expected_lines, start=1))


def test_each_text_file_gets_distinct_log_id(spark, tmp_path, texts):
    counts_by_log_id = dict(
        read_text_logs(spark, f"{tmp_path}/*.log").groupBy("log_id").count().collect()
    )
    assert sorted(counts_by_log_id.values()) == [len(EDGE_CASE_LINES), 1500]
    assert max(counts_by_log_id) < 0


def test_write_text_log_writes_runs_in_order(spark, tmp_path):
    log_df = make_log_df(spark, JULY_LOG, EDGE_CASE_LINES).repartition(3)
    output_path = str(tmp_path / "text")
    write_text_log(log_df, output_path)
    text = b"".join(
        path.read_bytes() for path in sorted(data_file_mtimes(output_path))
    ).decode()
    assert text.split("\n") == [*JULY_LOG, *EDGE_CASE_LINES, ""]
    with pytest.raises(InvalidArgument, match="exists already"):
        write_text_log(log_df, output_path)


def test_write_text_log_escapes_embedded_newlines(spark, tmp_path):
    # Simulate a log injection attempt with an embedded newline.
    write_text_log(
        make_log_df(spark, [f"a note\n{JULY_LOG[1]}"]), str(tmp_path / "text")
    )
    lines = read_text_logs(spark, str(tmp_path / "text")).select("line").collect()
    assert lines == [(f"a note\\n{JULY_LOG[1]}",)]
