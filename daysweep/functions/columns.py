"""Quote and resolve column names that may contain special characters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from daysweep.errors import InvalidArgument


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a top-level column by name, without treating dots as struct field access."""
    return col(quote_identifier(name))


def is_case_sensitive(spark: SparkSession) -> bool:
    """Return whether identifiers are case-sensitive in this session."""
    return spark.conf.get("spark.sql.caseSensitive").lower() == "true"


def resolve_field(df: DataFrame, name: str) -> StructField:
    """Resolve a column name to its schema field, honoring the session's case sensitivity."""
    fields = df.schema.fields
    matches = [field for field in fields if field.name == name]
    if not matches and not is_case_sensitive(df.sparkSession):
        matches = [field for field in fields if field.name.lower() == name.lower()]
    if len(matches) != 1:
        raise InvalidArgument(f"expected one column {name!r} among {df.columns}")
    return matches[0]
