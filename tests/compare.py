"""Compare a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_as_sql(actual_df: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that column names, order and types match, and that rows match including duplicates."""
    with connect(data_dir) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        for left, right in (("actual", "expected"), ("expected", "actual")):
            extra_rows = (
                connection.sql(f"FROM {left} EXCEPT ALL FROM {right}")
                .limit(5)
                .fetchall()
            )
            assert not extra_rows, f"only in {left}: {extra_rows}"
