"""SQL fragments shared by the DuckDB reference queries."""


def in_range(day_expr: str, start: str = "2016-07-11", end: str = "2017-05-01") -> str:
    """Build a predicate testing whether `day_expr` equals a date in the range; false for null."""
    return f"coalesce({day_expr} IN ({days(start, end)}), false)"


def days(start: str = "2016-07-11", end: str = "2017-05-01") -> str:
    """Build a date spine query with one row per `day` in [start, end)."""
    return (
        "SELECT CAST(range AS DATE) AS day "
        f"FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)"
    )


def parse_iso_day(expr: str) -> str:
    """Build an expression that parses a strict YYYY-MM-DD date, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def parse_day_lenient(expr: str) -> str:
    """Build a date parsing expression that allows whitespace, unpadded fields and a time suffix."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"
    date_prefix = f"regexp_extract({trimmed}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})($|[ T])', 1)"
    return f"CASE WHEN {date_prefix} >= '0001' THEN try_cast({date_prefix} AS DATE) END"


def daily_ledger(table: str, day_expr: str) -> str:
    """Build a `day`, `n_deleted`, `rows_after` query over the default range, by `day_expr`."""
    return f"""
WITH per_day AS (SELECT {day_expr} AS dated, count(*) AS n FROM {table} GROUP BY dated)
SELECT day,
       coalesce((SELECT n FROM per_day WHERE dated = day), 0) AS n_deleted,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_day
        WHERE (dated BETWEEN DATE '2016-07-11' AND day) IS NOT TRUE) AS rows_after
FROM ({days()})
"""


def log_lines(runs_relation: str) -> str:
    """Build a `run_id`, `seq`, `line` query from rows of `run_id`, `table_name`, `start_day`."""
    return f"""
WITH run_days AS (
    SELECT run_id, table_name, start_day,
           CAST(unnest(range(start_day, DATE '2017-05-01', INTERVAL 1 DAY)) AS DATE) AS day
    FROM {runs_relation}
)
SELECT run_id, 2 * (day - start_day) + 1 AS seq,
       'delete record... date_time=' || day || ' ,table=' || table_name AS line
FROM run_days
UNION ALL
SELECT run_id, 2 * (day - start_day) + 2,
       'delete ' || (day + 1) || ' record finished... sql: delete from ' || table_name
       || ' where date_time = ''' || day || ''' ;'
FROM run_days
UNION ALL
SELECT run_id, 2 * greatest(DATE '2017-05-01' - start_day, 0) + 1, 'Delete record job finished...'
FROM {runs_relation}
"""


BERLIN_TIME = "timezone('Europe/Berlin', date_time)"

RESOLVED_REQUESTS = f"""
SELECT request_id, {parse_iso_day("start_text")} AS start_day,
       CASE WHEN table_text IN ('user_album_play_day', 'play_event', 'album_search_day',
                                'album_purchase') THEN table_text END AS table_name
FROM (SELECT request_id,
             coalesce(nullif(start_arg, ''), '2016-07-11') AS start_text,
             coalesce(nullif(table_arg, ''), 'user_album_play_day') AS table_text
      FROM purge_request)
"""

VALID_REQUESTS = f"""
SELECT * FROM ({RESOLVED_REQUESTS}) WHERE start_day IS NOT NULL AND table_name IS NOT NULL
"""

PARSED_LOG = rf"""
WITH fields AS (
    SELECT log_id, line_no, line,
           regexp_extract(line, '^delete record\.\.\. date_time=(\S+) ,table=(\w+)$',
                          ['day', 'name']) AS s,
           regexp_extract(line, '^delete (\S+) record finished\.\.\. sql: delete from (\w+) '
                          || 'where date_time = ''(\S+)'' ;$', ['next', 'name', 'day']) AS f
    FROM purge_log
), dated AS (
    SELECT *, {parse_iso_day("s.day")} AS started,
           CASE WHEN {parse_iso_day("f.next")} IS NOT NULL THEN {parse_iso_day("f.day")} END AS finished
    FROM fields
)
SELECT log_id, line_no,
       CASE WHEN started IS NOT NULL THEN 'start'
            WHEN finished IS NOT NULL THEN 'finish'
            WHEN line = 'Delete record job finished...' THEN 'closing'
            ELSE 'other' END AS kind,
       CASE WHEN started IS NOT NULL THEN s.name
            WHEN finished IS NOT NULL THEN f.name END AS table_name,
       coalesce(started, finished) AS day
FROM dated
"""

FINISH_LINES = f"SELECT * FROM ({PARSED_LOG}) WHERE kind = 'finish'"

SURVIVING_PLAYS = f"SELECT * FROM user_album_play_day WHERE NOT {in_range('date_time')}"
