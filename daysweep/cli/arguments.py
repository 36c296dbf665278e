"""CLI subcommands and arguments. Each subcommand uses its handler's docstring as help text."""

from argparse import ArgumentParser
from collections.abc import Callable

from daysweep.cli import commands
from daysweep.jobs.run import LOCK_WAIT_SECONDS
from daysweep.rules import STANDARD_POLICY, Match

_DEFAULT_EXPIRY = STANDARD_POLICY.expiry

# Defaults for arguments that shared helpers read but only some subcommands define.
_ARGUMENT_DEFAULTS = {
    "database": None,
    "lock_wait": LOCK_WAIT_SECONDS,
    "named_table": None,
    "rows": None,
    "start": None,
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected subcommand's handler in `command`."""
    parser = ArgumentParser(
        "daysweep", description="Day-range retention for Spark tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable[[ArgumentParser], None]
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, **_ARGUMENT_DEFAULTS)
        for add_group in arg_groups:
            add_group(subparser)
        return subparser

    add_command(
        "purge",
        commands.purge,
        _add_start_and_table_args,
        _add_rule_args,
        _run,
        _add_purge_args,
    )

    preview_parser = add_command(
        "preview",
        commands.preview,
        _add_start_and_table_args,
        _add_rule_args,
        _add_catalog_args,
        _add_report_args,
    )
    preview_parser.add_argument("--show", choices=commands.PREVIEWS, default="days")

    tables_parser = add_command(
        "purge-tables", commands.purge_many, _run, _add_output_arg
    )
    tables_parser.add_argument("rules", help="a TOML file with one section per table")

    requests_parser = add_command(
        "purge-requests",
        commands.purge_requests,
        _add_queue_args,
        _run,
        _add_output_arg,
    )
    requests_parser.add_argument(
        "--checkpoint", help="take only new requests, remembering them here"
    )
    requests_parser.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    folder_parser = add_command(
        "purge-folder", commands.purge_files, _add_folder_args, _add_rule_args
    )
    folder_parser.add_argument(
        "--format", choices=("parquet", "orc"), default="parquet"
    )

    add_command(
        "purge-exports", commands.purge_text_exports, _add_folder_args, _add_rule_args
    )

    database_parser = add_command(
        "purge-database",
        commands.purge_database,
        _add_start_and_table_args,
        _add_rule_args,
        _add_log_arg,
    )
    database_parser.add_argument(
        "--connection",
        required=True,
        help="a TOML file with the JDBC url, user and password",
    )

    log_parser = add_command(
        "log", commands.inspect_log, _add_rule_args, _add_log_arg, _add_report_args
    )
    log_parser.add_argument("--show", choices=commands.LOG_REPORTS, default="ranges")

    add_command(
        "audit",
        commands.audit,
        _add_table_arg,
        _add_rule_args,
        _add_catalog_args,
        _add_log_arg,
        _add_report_args,
    )
    add_command("import-log", commands.import_log, _add_log_arg).add_argument(
        "source", help="files or a glob"
    )
    add_command("export-log", commands.export_log, _add_log_arg).add_argument(
        "target", help="a new folder"
    )
    add_command("recover", commands.recover, _add_table_arg, _run)
    add_command("unused", commands.list_unused, _add_table_arg, _add_catalog_args)
    add_command("unlock", commands.unlock, _add_table_arg, _add_catalog_args)
    return parser


def _add_start_and_table_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "start",
        nargs="?",
        help=f"first day to delete (default {_DEFAULT_EXPIRY.start})",
    )
    table_group = parser.add_mutually_exclusive_group()
    table_group.add_argument(
        "table", nargs="?", help=f"default {STANDARD_POLICY.default_table}"
    )
    table_group.add_argument(
        "--table", dest="named_table", metavar="TABLE", help="if there is no start"
    )


def _add_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("table")


def _add_folder_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="left unchanged")
    parser.add_argument("target", help="a folder that does not exist yet")
    parser.add_argument(
        "--start", help=f"first day to delete (default {_DEFAULT_EXPIRY.start})"
    )


def _add_queue_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "queue", help="Parquet files of request_id, start_arg and table_arg"
    )
    parser.add_argument(
        "--tables",
        nargs="+",
        default=STANDARD_POLICY.tables,
        help="what requests may purge",
    )
    _add_rule_args(parser)


def _add_rule_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("which rows expire")
    group.add_argument("--end", help=f"first day to keep ({_DEFAULT_EXPIRY.end})")
    group.add_argument(
        "--column", default=_DEFAULT_EXPIRY.column, help="date column (%(default)s)"
    )
    group.add_argument(
        "--match",
        choices=[match.value for match in Match],
        help=f"values that equal a day, or all that fall on it ({_DEFAULT_EXPIRY.match})",
    )
    group.add_argument(
        "--zone", default=_DEFAULT_EXPIRY.zone, help="zone for instants (%(default)s)"
    )


def _add_purge_args(parser: ArgumentParser) -> None:
    mode_group = parser.add_argument_group(
        "instead of a start day"
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="start where the log breaks off"
    )
    mode_group.add_argument(
        "--repair", action="store_true", help="redo finished days that hold rows"
    )
    mode_group.add_argument(
        "--keep-days", type=int, help="keep so many days before today"
    )
    parser.add_argument(
        "--today", help="for --keep-days (default: the day of the latest load)"
    )
    parser.add_argument(
        "--clock-column", default="loaded_at", help="time of loading (%(default)s)"
    )
    parser.add_argument(
        "--step-days", type=int, help="commit and log in steps of so many days"
    )
    parser.add_argument(
        "--time-limit", type=float, help="seconds after which no step is committed"
    )
    parser.add_argument(
        "--log-ahead", action="store_true", help="log a step's start before it"
    )
    parser.add_argument(
        "--scope",
        help="an SQL condition for the partitions with expired rows; the log trusts it",
    )
    group = parser.add_argument_group("what to keep of the expired rows")
    sink_group = group.add_mutually_exclusive_group()
    sink_group.add_argument("--archive", help="a table to move them to")
    sink_group.add_argument("--rollup", help="a table for their monthly totals")
    group.add_argument(
        "--per", nargs="+", default=[], help="for --rollup: columns to group by"
    )
    group.add_argument(
        "--totals", nargs="+", default=[], help="for --rollup: columns to add up"
    )


def _run(parser: ArgumentParser) -> None:
    _add_catalog_args(parser)
    _add_log_arg(parser)
    parser.add_argument(
        "--lock-wait", type=float, help="seconds to wait for a lock (%(default)s)"
    )


def _add_catalog_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", help="in Spark's catalog (default: the current one)"
    )


def _add_log_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--log", required=True, help="the folder of the progress log")


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole report to this new Parquet folder"
    )


def _add_report_args(parser: ArgumentParser) -> None:
    """Add output and row limit options. Only reports that can be regenerated are truncated."""
    _add_output_arg(parser)
    parser.add_argument(
        "--rows", type=int, default=400, help="else print so many (%(default)s)"
    )
