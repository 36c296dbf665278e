"""Handlers for the CLI subcommands."""

import logging
from argparse import Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from daysweep.cli.settings import read_connection, read_rules
from daysweep.errors import InvalidArgument
from daysweep.functions.columns import quote_identifier
from daysweep.jobs.archive import archiving, create_archive
from daysweep.jobs.batch import apply_requests, purge_tables
from daysweep.jobs.change import PurgeResult, no_guard, time_limit
from daysweep.jobs.database import purge_database_table
from daysweep.jobs.folders import purge_exports, purge_folder
from daysweep.jobs.handover import ExpiredRowSink
from daysweep.jobs.purge import (
    purge_older_than,
    purge_table,
    get_purgeable_table,
    repair_finished_days,
    resume_purge,
)
from daysweep.jobs.reclaim import (
    reclaim_storage,
    recover_inserts,
    unexplained_folders,
    unused_folders,
)
from daysweep.jobs.rollup import rolling_up
from daysweep.jobs.run import Run
from daysweep.operators import counts, logs
from daysweep.operators.requests import REQUEST_SCHEMA
from daysweep.operators.rows import deleted_rows
from daysweep.rules import STANDARD_POLICY, Expiry, Match, Policy
from daysweep.sources.catalog import CatalogTable
from daysweep.sources.lock import break_lock
from daysweep.sources.log import append_log, read_log, read_text_logs, write_text_log
from daysweep.sources.text import read_lines
from daysweep.streaming.service import serve_requests
from daysweep.streaming.streams import Schedule, read_arrivals

logger = logging.getLogger(__name__)

PREVIEWS = {
    "days": lambda table, expiry: counts.deleted_counts(table.read(), expiry),
    "rows": lambda table, expiry: deleted_rows(table.read(), expiry),
    "partitions": lambda table, expiry: counts.plan_partition_changes(
        table.read(), expiry, table.partition_columns
    ),
    "gap": lambda table, expiry: counts.compare_match_modes(table.read(), expiry),
    "texts": lambda table, expiry: counts.find_unmatched_date_strings(
        table.read(), expiry.column
    ),
}

LOG_REPORTS = {
    "ranges": lambda log_df, expiry: logs.find_finished_ranges(log_df, expiry.column),
    "resume": lambda log_df, expiry: logs.find_resume_days(log_df, expiry),
    "stopped": lambda log_df, expiry: logs.find_interrupted_days(log_df, expiry.column),
    "lines": lambda log_df, expiry: logs.parse_log(log_df, expiry.column),
}


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete a range of days from a table, and log them."""
    run = _run(spark, args)
    table = _resolve_table_name(args)
    expiry = _expiry(args)
    _check_purge_options(args)
    guard = no_guard if args.time_limit is None else time_limit(args.time_limit)
    scope = expr(args.scope) if args.scope else None
    get_purgeable_table(run, table, expiry)
    options = {"step_days": args.step_days, "scope": scope, "guard": guard}
    options |= {"keeper": _keeper(run, args), "log_ahead": args.log_ahead}
    if args.keep_days is not None:
        options |= {"date_column": args.column, "clock_column": args.clock_column}
        options |= {"today": args.today, "zone": args.zone}
        result = purge_older_than(run, table, args.keep_days, **options)
    elif args.repair:
        result = repair_finished_days(run, table, expiry, **options)
    elif args.resume:
        result = resume_purge(run, table, expiry, **options)
    else:
        result = purge_table(run, table, expiry, **options)
    _print_result(result)
    _clean_up_storage(run, [table])


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show what a purge would delete or miss, without changing anything."""
    _output_report(PREVIEWS[args.show](_find_table(spark, args), _expiry(args)), args)


def purge_many(spark: SparkSession, args: Namespace) -> None:
    """Purge several tables, each by its own rule."""
    run = _run(spark, args)
    rules = read_rules(args.rules)
    _check_output_available(run, args)
    _output_report(purge_tables(run, rules), args)
    _clean_up_storage(run, rules)


def purge_requests(spark: SparkSession, args: Namespace) -> None:
    """Process a queue of purge requests, once or as a service."""
    run = _run(spark, args)
    policy = Policy(tuple(args.tables), _expiry(args))
    if args.checkpoint:
        requests_df = read_arrivals(spark, args.queue, REQUEST_SCHEMA)
        schedule = Schedule(args.checkpoint, args.every)
        serve_requests(run, requests_df, policy, schedule).awaitTermination()
    elif args.every:
        raise InvalidArgument("--every needs a --checkpoint")
    else:
        requests_df = spark.read.schema(REQUEST_SCHEMA).parquet(
            args.queue, recursiveFileLookup=True
        )
        _check_output_available(run, args)
        _output_report(apply_requests(run, requests_df, policy), args)
    existing_tables = {
        table.name for table in spark.catalog.listTables(quote_identifier(run.database))
    }
    _clean_up_storage(run, [name for name in policy.tables if name in existing_tables])


def purge_files(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of data files without its expired rows."""
    result = purge_folder(spark, args.source, args.target, _expiry(args), args.format)
    print(f"{result.kept} rows kept, {result.deleted} left out")


def purge_text_exports(spark: SparkSession, args: Namespace) -> None:
    """Parse tab-separated exports of daily plays into typed rows, dropping expired lines."""
    expiry = _expiry(args)
    result = purge_exports(read_lines(spark, args.source), args.target, expiry)
    print("{} lines kept, {} dropped, {} quarantined".format(*result))


def purge_database(spark: SparkSession, args: Namespace) -> None:
    """Delete a range day by day inside a relational database, and log the days."""
    database = read_connection(args.connection)
    result = purge_database_table(
        _run(spark, args), database, _resolve_table_name(args), _expiry(args)
    )
    _print_result(result)


def inspect_log(spark: SparkSession, args: Namespace) -> None:
    """Show which days the log reports as finished or stopped, and where to resume."""
    _output_report(
        LOG_REPORTS[args.show](read_log(spark, args.log), _expiry(args)), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count the rows remaining in a table for days logged as finished."""
    table = _find_table(spark, args)
    log_df = read_log(spark, args.log)
    _output_report(
        logs.audit_finished(log_df, table.read(), table.name, _expiry(args)), args
    )


def import_log(spark: SparkSession, args: Namespace) -> None:
    """Append plain-text logs of earlier runs to the progress log."""
    append_log(read_text_logs(spark, args.source), args.log)


def export_log(spark: SparkSession, args: Namespace) -> None:
    """Write the progress log as plain text."""
    write_text_log(read_log(spark, args.log), args.target)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover rows that other sessions inserted into a stale table location."""
    print(
        f"{args.table}: {recover_inserts(_run(spark, args), args.table)} rows recovered"
    )


def list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a table's earlier versions that are safe to remove."""
    table = _find_table(spark, args)
    for folder in unused_folders(table):
        print(folder)
    for folder in unexplained_folders(table):
        logger.warning(
            "not listed, since it may hold rows that the table lacks: %s", folder
        )


def unlock(spark: SparkSession, args: Namespace) -> None:
    """Release a stale table lock held by a terminated application."""
    break_lock(_find_table(spark, args))


def _check_purge_options(args: Namespace) -> None:
    """Reject options the purge mode would ignore, since an ignored bound could delete too much."""
    is_rolling = args.keep_days is not None
    if args.start and (args.resume or args.repair or is_rolling):
        raise InvalidArgument(
            "--resume, --repair and --keep-days choose the start; give --table"
        )
    if is_rolling and (args.end is not None or args.match == Match.EXACT):
        raise InvalidArgument("--keep-days chooses the end and takes whole days")
    if args.today is not None and not is_rolling:
        raise InvalidArgument("--today needs --keep-days")
    if (args.per or args.totals) and not args.rollup:
        raise InvalidArgument("--per and --totals need --rollup")


def _check_output_available(run: Run, args: Namespace) -> None:
    """Fail fast if the output path exists, since a purge report cannot be regenerated."""
    if args.output and run.storage.exists(args.output):
        raise InvalidArgument(f"the output {args.output} exists already")


def _keeper(run: Run, args: Namespace) -> ExpiredRowSink | None:
    table = _resolve_table_name(args)
    if args.archive:
        create_archive(run, table, args.archive)
        return archiving(run, table, args.archive)
    if args.rollup:
        totals = {f"total_{name}": name for name in args.totals}
        return rolling_up(run, table, args.rollup, _expiry(args), args.per, totals)
    return None


def _run(spark: SparkSession, args: Namespace) -> Run:
    return Run(spark, args.log, args.database, args.lock_wait)


def _resolve_table_name(args: Namespace) -> str:
    return args.table or args.named_table or STANDARD_POLICY.default_table


def _find_table(spark: SparkSession, args: Namespace) -> CatalogTable:
    database = args.database or spark.catalog.currentDatabase()
    return CatalogTable.find(spark, database, _resolve_table_name(args))


def _expiry(args: Namespace) -> Expiry:
    defaults = STANDARD_POLICY.expiry
    start = args.start or defaults.start
    end = defaults.end if args.end is None else args.end
    return Expiry(start, end, args.column, args.match or defaults.match, args.zone)


def _output_report(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        candidate_keys = (
            "request_id",
            "log_id",
            "line_no",
            "table_name",
            "start_day",
            "day",
        )
        sort_keys = [key for key in candidate_keys if key in df.columns]
        row_limit = df.count() if args.rows is None else args.rows
        (df.orderBy(sort_keys) if sort_keys else df).show(row_limit, truncate=False)


def _print_result(result: PurgeResult) -> None:
    expiry = result.expiry
    print(
        f"{result.table}: {result.n_deleted} rows deleted on {expiry.n_days} days "
        f"from {expiry.start} up to but excluding {expiry.end}"
    )


def _clean_up_storage(run: Run, tables: Iterable[str]) -> None:
    for table in tables:
        for folder in reclaim_storage(run, table):
            print(f"{table}: no longer used, but still holding expired rows: {folder}")
