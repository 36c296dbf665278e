"""Exceptions raised by retention jobs."""


class RetentionError(Exception):
    """Base class for all daysweep exceptions."""


class InvalidArgument(RetentionError, ValueError):
    """A date, table, column or path is invalid. Raised before anything is modified."""


class CountMismatch(RetentionError):
    """Input and output row counts do not reconcile, so the change was not committed."""


class TableChanged(RetentionError):
    """A concurrent writer replaced files that the purge had already counted."""


class TableLocked(RetentionError):
    """Timed out waiting for a table lock held by another job."""


class UnfinishedHandover(RetentionError):
    """An interrupted purge archived or rolled up rows without deleting them. Complete it first."""


class PurgeStopped(RetentionError):
    """A guard stopped the purge before its next commit. Rerun the purge to complete it."""


class TablesFailed(RetentionError):
    """Some tables failed and the rest completed. `errors` maps each failed table to its error."""

    def __init__(self, errors: dict[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{table}: {error}" for table, error in errors.items())
        )
        self.errors = errors
