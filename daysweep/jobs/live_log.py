"""Log each step's start before deleting its rows, so the log shows where a killed purge stopped."""

import pyarrow as pa
from pyspark.sql.functions import lit

from daysweep.jobs.run import Run
from daysweep.operators.spine import delete_log
from daysweep.rules import Expiry
from daysweep.sources.log import append_log_from_driver, new_log_id


class ProgressLogWriter:
    """Precomputes a run's log lines and appends them as each step starts and finishes.

    A completed run has the same lines and line numbers as it would without `log_ahead`.
    """

    def __init__(self, run: Run, table: str, expiry: Expiry) -> None:
        self._run, self._expiry = run, expiry
        log_df = delete_log(run.spark, table, expiry).withColumnRenamed(
            "seq", "line_no"
        )
        self._lines = log_df.select(lit(new_log_id()).alias("log_id"), "*").toArrow()

    def start(self, step: Expiry) -> None:
        """Append the start line for each day in the step."""
        self._append(list(self._places(step)[0::2]))

    def finish(self, step: Expiry) -> None:
        """Append the step's finish lines, plus the closing line if this is the last step."""
        closing_indices = [len(self._lines) - 1] if step.end == self._expiry.end else []
        self._append([*self._places(step)[1::2], *closing_indices])

    def _places(self, step: Expiry) -> range:
        offset = 2 * self._expiry.until(step.start).n_days
        return range(offset, offset + 2 * step.n_days)

    def _append(self, indices: list[int]) -> None:
        if indices:
            lines = self._lines.take(pa.array(indices))
            append_log_from_driver(self._run.storage, lines, self._run.log_path)
