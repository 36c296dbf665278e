"""Running sums."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_before(column: str, window_spec: WindowSpec) -> Column:
    """Sum a column over all preceding rows, returning 0 for the first row."""
    return coalesce(
        F.sum(column).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
