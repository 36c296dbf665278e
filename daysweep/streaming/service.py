"""Streaming services that process purge requests and monitor the logs of running purges."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daysweep.jobs.batch import apply_requests
from daysweep.jobs.purge import get_purgeable_table
from daysweep.jobs.reclaim import reclaim_storage
from daysweep.jobs.run import Run
from daysweep.operators.logs import summarize_log_progress
from daysweep.rules import Expiry, Policy
from daysweep.streaming.aggregates import start_upsert_stream
from daysweep.streaming.streams import Schedule


def serve_requests(
    run: Run, requests_df: DataFrame, policy: Policy, schedule: Schedule
) -> StreamingQuery:
    """Apply each micro-batch of purge requests to the policy's tables, skipping invalid requests.

    A batch is committed only after its purges finish. A replayed batch finds nothing to delete, so
    it costs a scan of the date column but no rewrite. Partition the tables by day: an unpartitioned
    table is rewritten by every batch that finds a row to delete.
    """
    for table in policy.tables:
        get_purgeable_table(run, table, policy.expiry)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cleanup of old versions is deferred by one batch so that in-flight queries can finish.
        for table in policy.tables:
            reclaim_storage(run, table)
        apply_requests(run, batch_df, policy)

    return schedule.writer(requests_df).foreachBatch(apply_batch).start()


def follow_logs(
    run: Run, lines_df: DataFrame, table: str, expiry: Expiry, schedule: Schedule
) -> StreamingQuery:
    """Upsert `summarize_log_progress` results for a log stream into a table sharded by log ID.

    State is three numbers per log and table, regardless of the line count. A micro-batch rewrites
    only the shards of logs for which it contains completion lines.
    """
    progress_df = summarize_log_progress(lines_df, expiry)
    return start_upsert_stream(
        run, progress_df, table, ["log_id", "table_name"], schedule
    )
