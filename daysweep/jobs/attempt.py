"""Pre- and post-commit steps shared by all table layouts."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from daysweep.jobs.change import Guard, PendingPurge, StopDay
from daysweep.jobs.handover import (
    ExpiredRowSink,
    check_covers_pending_handoffs,
    clear_handoff_marker,
    hand_off_expired_rows,
    has_handoff_marker,
    get_pending_handoffs,
)
from daysweep.jobs.run import Run
from daysweep.sources.catalog import CatalogTable


class PurgeAttempt:
    """One attempt to purge a table's current state. `lock` acquires its lock if not yet held."""

    def __init__(
        self,
        run: Run,
        table: CatalogTable,
        guard: Guard,
        keeper: ExpiredRowSink | None,
        lock: Callable[[], AbstractContextManager],
    ) -> None:
        self.run = run
        self.table = table
        self.guard = guard
        self._keeper, self._lock = keeper, lock
        self._consigned = get_pending_handoffs(run, table)
        if has_handoff_marker(table) and not self._consigned:
            with self._unchanged():
                self.table = clear_handoff_marker(table)

    def check_allowed(self, pending: PendingPurge) -> None:
        """Raise UnfinishedHandover if another purge must finish first. Call before writing."""
        check_covers_pending_handoffs(self._consigned, self._keeper, pending)

    def stop_if_due(
        self, pending: PendingPurge, check_files: Callable[[], None] | None = None
    ) -> None:
        """Raise PurgeStopped early if the guard is certain to stop, to avoid copying retained rows.

        Expired rows are written to the sink first, as they are before any other guard call.
        """
        if isinstance(self.guard, StopDay) and self.guard.stops(pending.expiry):
            self._hand_over_and_ask(pending, check_files)

    @contextmanager
    def committing(
        self, pending: PendingPurge, check_files: Callable[[], None] | None = None
    ) -> Iterator[None]:
        """Write to the sink and call the guard, then hold the table lock while the block commits."""
        self._hand_over_and_ask(pending, check_files)
        with self._unchanged(check_files):
            yield
            clear_handoff_marker(self.table)

    def _hand_over_and_ask(
        self, pending: PendingPurge, check_files: Callable[[], None] | None
    ) -> None:
        lock_and_validate = partial(self._unchanged, check_files)
        if self._keeper and pending.n_deleted:
            self.table = hand_off_expired_rows(
                self.run,
                self.table,
                self._keeper,
                pending,
                self._consigned,
                lock_and_validate,
            )
        self.guard(pending)

    @contextmanager
    def _unchanged(
        self, check_files: Callable[[], None] | None = None
    ) -> Iterator[None]:
        with self._lock():
            self.table.check_unchanged()
            if check_files:
                check_files()
            yield
