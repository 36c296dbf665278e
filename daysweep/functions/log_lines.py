"""Format and parse progress log lines using three shared templates."""

import re
from collections.abc import Callable
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_add, length, lit, shiftright, when

from daysweep.rules import DAY_PATTERN, TABLE_PATTERN

# The log format is whitespace- and case-sensitive. In a finish line, the deleted day is the date
# in the SQL statement; the leading date is the following day.
START_LINE = "delete record... {column}={day} ,table={table}"
FINISH_LINE = "delete {next_day} record finished... sql: delete from {table} where {column} = '{day}' ;"
CLOSING_LINE = "Delete record job finished..."

_DAY_WIDTH = len("YYYY-MM-DD")


class ParsedLogLine(NamedTuple):
    """A line parsed against one template. `table_name` and `day` are valid only if `matches`."""

    matches: Column
    table_name: Column
    day: Column


def build_log_line(
    line_no: Column,
    table: Column,
    n_days: Column,
    nth_day: Callable[[Column], Column],
    date_column: str,
) -> Column:
    """Build log line `line_no` (1-based): a start and a finish line per day, then a closing line.

    `nth_day` maps a 0-based index to a day of the run. Each line depends only on its position, so
    a log of any length can be generated in parallel.
    """
    day = nth_day(shiftright(line_no - 1, 1).cast("int"))
    values = {
        "column": lit(date_column),
        "table": table,
        "day": day.cast("string"),
        "next_day": date_add(day, 1).cast("string"),
    }
    return (
        when(line_no > n_days * 2, lit(CLOSING_LINE))
        .when(line_no % 2 == 1, _render_template(START_LINE, values))
        .otherwise(_render_template(FINISH_LINE, values))
    )


def parse_log_line(line: Column, template: str, date_column: str) -> ParsedLogLine:
    """Parse each line against the START_LINE or FINISH_LINE template.

    The entire line must match and every date in it must be valid. The two dates in a finish line
    need not be consecutive.
    """
    fields = _extract_fields(line, template, date_column)
    days = {
        name: fields[name].try_cast("date")
        for name in ("day", "next_day")
        if name in fields
    }
    # A prefix or suffix check is much cheaper than the regex and rules out the other line types.
    prefix = template[: template.index("{")]
    suffix = template[template.rindex("}") + 1 :]
    matches = line.endswith(suffix) if suffix else line.startswith(prefix)
    matches &= line.rlike(_template_to_regex(template, date_column))
    for day in days.values():
        matches &= day.isNotNull()
    return ParsedLogLine(matches, fields["table"], days["day"])


def _split_template(template: str) -> list[tuple[str, str | None]]:
    """Split a template into (literal text, following field name or None) pairs."""
    return [(literal, name) for literal, name, _, _ in Formatter().parse(template)]


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for literal, name in _split_template(template):
        parts += [lit(literal), values[name]] if name else [lit(literal)]
    return concat(*parts)


def _template_to_regex(template: str, date_column: str) -> str:
    patterns = {
        "column": re.escape(date_column),
        "table": TABLE_PATTERN,
        "day": DAY_PATTERN,
        "next_day": DAY_PATTERN,
    }
    parts = (
        re.escape(literal) + patterns.get(name, "")
        for literal, name in _split_template(template)
    )
    return rf"\A{''.join(parts)}\z"


def _extract_fields(line: Column, template: str, date_column: str) -> dict[str, Column]:
    """Extract fields by byte offset, assuming the line matches the template.

    Only the table name varies in length, so every other field is at a fixed offset from the start
    or end of the line.
    """
    widths = {
        "column": len(date_column.encode()),
        "day": _DAY_WIDTH,
        "next_day": _DAY_WIDTH,
    }
    fixed_width = sum(
        len(literal) + widths.get(name, 0)
        for literal, name in _split_template(template)
    )
    line_bytes = line.cast("binary")
    position = lit(1)
    fields = {}
    for literal, name in _split_template(template):
        position += len(literal)
        if name:
            width = (
                length(line_bytes) - fixed_width
                if name == "table"
                else lit(widths[name])
            )
            fields[name] = line_bytes.substr(position, width).cast("string")
            position += width
    return fields
