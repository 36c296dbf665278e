"""Parse tab-separated export lines into typed columns and classify them for retention.

Spark's CSV reader trims, unquotes and tolerates malformed input. Retention must not act on a guess,
so a line is valid only if every field exactly matches the format of its declared type.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, split, when

from daysweep.errors import InvalidArgument
from daysweep.functions.columns import column
from daysweep.functions.matching import is_expired
from daysweep.rules import DAY_PATTERN, Expiry

# Schema of the daily plays export, in field order, and its null marker.
PLAY_DAY_FIELDS = {
    "user_id": "bigint",
    "album_id": "bigint",
    "date_time": "date",
    "play_count": "bigint",
    "play_seconds": "bigint",
}
NULL_TEXT = "NULL"

KEPT = "kept"
DROPPED = "dropped"
QUARANTINED = "quarantined"

# Regex for each supported type. Eighteen digits always fit into a bigint.
_FIELD_PATTERNS = {"bigint": r"-?\d{1,18}+", "date": DAY_PATTERN, "string": r"[^\t]*+"}


def classify_lines(
    lines: DataFrame, expiry: Expiry, fields: Mapping[str, str] = PLAY_DAY_FIELDS
) -> DataFrame:
    """Parse the `line` column, adding one typed column per field and a `status`.

    A valid line is 'dropped' if it has expired and 'kept' otherwise. Headers, blank, truncated or
    concatenated lines, and lines with an invalid number or date have no reliable date, so they are
    'quarantined' with null fields. Each line is matched once and split once.
    """
    _check_fields(lines, fields)
    line, raw_values = col("line"), col("_texts")
    patterns = (
        f"(?:{_FIELD_PATTERNS[data_type]}|{NULL_TEXT})" for data_type in fields.values()
    )
    is_well_formed = line.rlike(r"\A" + r"\t".join(patterns) + r"\z")

    typed_columns = {}
    is_valid = raw_values.isNotNull()
    for index, (name, data_type) in enumerate(fields.items()):
        typed_columns[name] = when(
            raw_values[index] != NULL_TEXT, raw_values[index].try_cast(data_type)
        )
        is_valid &= column(name).isNotNull() | (raw_values[index] == NULL_TEXT)
    parsed_lines = (
        lines.withColumn("_texts", when(is_well_formed, split(line, "\t")))
        .withColumns(typed_columns)
        .withColumn("_readable", is_valid)
        .withColumns({name: when(col("_readable"), column(name)) for name in fields})
    )
    status = (
        when(~col("_readable"), QUARANTINED)
        .when(is_expired(parsed_lines, expiry), DROPPED)
        .otherwise(KEPT)
    )
    return parsed_lines.withColumn("status", status).drop("_texts", "_readable")


def _check_fields(lines: DataFrame, fields: Mapping[str, str]) -> None:
    unsupported = sorted(set(fields.values()) - set(_FIELD_PATTERNS))
    if unsupported:
        raise InvalidArgument(
            f"export fields must be {sorted(_FIELD_PATTERNS)}, not {unsupported}"
        )
    names = [
        name.lower()
        for name in (*lines.columns, *fields, "status", "_texts", "_readable")
    ]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise InvalidArgument(
            f"the names {duplicates} are taken; give those fields other names"
        )
