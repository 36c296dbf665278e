"""Per-table locks that prevent appends to a location that a purge is about to replace.

The lock is a view in the table's database, because view creation is atomic in a metastore while
file creation is not on every file system. Locks never expire or get preempted: a stalled purge can
be rerun, but a lost append is unrecoverable. After a crash, release the lock with `break_lock`.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import AnalysisException

from daysweep.errors import TableLocked
from daysweep.sources.catalog import CatalogTable, qualified_name

_INITIAL_BACKOFF_SECONDS = 0.05
_MAX_BACKOFF_SECONDS = 5.0


@contextmanager
def table_lock(table: CatalogTable, wait_seconds: float) -> Iterator[None]:
    """Acquire the table lock and release it on exit. Raises TableLocked on timeout."""
    deadline = time.monotonic() + wait_seconds
    backoff_seconds = _INITIAL_BACKOFF_SECONDS
    while not _try_lock(table):
        if time.monotonic() >= deadline:
            raise TableLocked(
                f"{table.name} is locked; the comment of the view {_lock_name(table)} says by "
                "whom. If that application has ended, unlock the table."
            )
        time.sleep(backoff_seconds)
        backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)
    try:
        yield
    finally:
        break_lock(table)


def break_lock(table: CatalogTable) -> None:
    """Release the table lock, regardless of which application holds it."""
    table.spark.sql(f"DROP VIEW IF EXISTS {_lock_name(table)}")


def _try_lock(table: CatalogTable) -> bool:
    app_id = table.spark.conf.get("spark.app.id")
    comment = f"held by {app_id} since {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"
    try:
        table.spark.sql(
            f"CREATE VIEW {_lock_name(table)} COMMENT ? AS SELECT 1 AS held", [comment]
        )
    except AnalysisException as error:
        # When two jobs race, the conflict is reported by the metastore rather than by Spark.
        already_locked = error.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS"
        if already_locked or "AlreadyExistsException" in str(error):
            return False
        raise
    return True


def _lock_name(table: CatalogTable) -> str:
    return qualified_name(table.database, f"{table.name}__lock")
