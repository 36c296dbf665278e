"""Reconcile input and output row counts, and reject a change if they do not match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daysweep.errors import CountMismatch


def count_rows(*dfs: DataFrame) -> list[int]:
    """Count several DataFrames in one action. Unfiltered Parquet or ORC needs only footer reads."""
    count_dfs = (df.agg(lit(index), F.count("*")) for index, df in enumerate(dfs))
    return [
        n_rows for _, n_rows in sorted(reduce(DataFrame.union, count_dfs).collect())
    ]


def reconcile_counts(label: str, total: int, **parts: int) -> None:
    """Raise CountMismatch unless the counts in `parts` sum to `total`."""
    if sum(parts.values()) != total:
        breakdown = " + ".join(f"{count} {name}" for name, count in parts.items())
        raise CountMismatch(f"{label}: expected {total} rows, but found {breakdown}")
