"""Day-range retention for Spark tables: preview a purge, run it safely, log it and audit it."""

from daysweep.errors import (
    CountMismatch,
    InvalidArgument,
    PurgeStopped,
    RetentionError,
    TableChanged,
    TableLocked,
    TablesFailed,
    UnfinishedHandover,
)
from daysweep.jobs.archive import archive_and_purge, archiving, create_archive
from daysweep.jobs.batch import apply_requests, purge_tables
from daysweep.jobs.change import PendingPurge, PurgeResult, stop_at, time_limit
from daysweep.jobs.folders import purge_exports, purge_folder
from daysweep.jobs.purge import (
    purge,
    purge_older_than,
    purge_table,
    purge_with_ledger,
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
from daysweep.jobs.sandbox import Sandbox
from daysweep.operators.counts import deleted_counts
from daysweep.operators.rows import delete_day, deleted_rows, on_day, surviving_rows
from daysweep.operators.spine import day_spine, delete_log
from daysweep.rules import STANDARD_POLICY, Expiry, Match, Policy
from daysweep.session import build_session
from daysweep.sources.log import append_log, read_log
from daysweep.streaming.loads import count_expired, load_unexpired
from daysweep.streaming.service import follow_logs, serve_requests
from daysweep.streaming.streams import Schedule, read_arrivals

__all__ = [
    "STANDARD_POLICY",
    "CountMismatch",
    "Expiry",
    "InvalidArgument",
    "Match",
    "PendingPurge",
    "Policy",
    "PurgeResult",
    "PurgeStopped",
    "RetentionError",
    "Run",
    "Sandbox",
    "Schedule",
    "TableChanged",
    "TableLocked",
    "TablesFailed",
    "UnfinishedHandover",
    "append_log",
    "apply_requests",
    "archive_and_purge",
    "archiving",
    "build_session",
    "count_expired",
    "create_archive",
    "day_spine",
    "delete_day",
    "delete_log",
    "deleted_counts",
    "deleted_rows",
    "follow_logs",
    "load_unexpired",
    "on_day",
    "purge",
    "purge_exports",
    "purge_folder",
    "purge_older_than",
    "purge_table",
    "purge_tables",
    "purge_with_ledger",
    "read_arrivals",
    "read_log",
    "reclaim_storage",
    "recover_inserts",
    "repair_finished_days",
    "resume_purge",
    "rolling_up",
    "serve_requests",
    "stop_at",
    "surviving_rows",
    "time_limit",
    "unexplained_folders",
    "unused_folders",
]
