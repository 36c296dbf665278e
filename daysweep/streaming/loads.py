"""Filter out or count late-arriving rows for dates that have already been purged.

Neither stream uses a watermark, because very late rows are exactly the ones they must handle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from daysweep.functions.columns import column
from daysweep.functions.matching import calendar_day
from daysweep.jobs.delivery import deliver, stage_rows
from daysweep.jobs.run import Run
from daysweep.operators.rows import deleted_rows, surviving_rows
from daysweep.rules import Expiry
from daysweep.session import cap_setting
from daysweep.sources.records import read_records, write_record
from daysweep.streaming.aggregates import start_overwrite_stream
from daysweep.streaming.streams import Schedule

_CALENDAR_PARTITIONS = 4


def load_unexpired(
    run: Run, arrivals: DataFrame, table: str, expiry: Expiry, schedule: Schedule
) -> StreamingQuery:
    """Append a stream to a table, filtering out expired rows.

    The table may have any layout, and is created unpartitioned if missing. Each micro-batch is
    staged next to it and recorded, so a replay publishes only what is still missing. Spark's file
    sink is also exactly-once, but its tables cannot be purged later. The stream is stateless.
    """
    unexpired_df = surviving_rows(arrivals, expiry)
    run.ensure_table(table, unexpired_df.schema).check_columns(unexpired_df.schema)
    previous_batch_dirs: list[str] = []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Once a batch starts, the previous one is committed and will not be replayed.
        while previous_batch_dirs:
            run.storage.remove(previous_batch_dirs.pop())
        # Batch IDs are not unique across streams, but the query ID is tied to the checkpoint.
        query_id = run.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        target = run.table(table)
        record_type = f"batch_{query_id}_{batch_id}"
        staging_dirs = [
            record["folder"]
            for record in read_records(run.storage, target, record_type).values()
        ]
        if not staging_dirs:
            with stage_rows(run, target, batch_df) as version:
                staging_dirs = [version.keep()]
                record_dir = write_record(
                    run.storage, target, record_type, {"folder": staging_dirs[0]}
                )
            previous_batch_dirs.extend([*staging_dirs, record_dir])
        with run.lock(target):
            deliver(run, target, staging_dirs[0])

    return schedule.writer(unexpired_df).foreachBatch(write_batch).start()


def count_expired(
    run: Run,
    arrivals: DataFrame,
    table: str,
    expiry: Expiry,
    schedule: Schedule,
    load_time_column: str = "loaded_at",
) -> StreamingQuery:
    """Aggregate incoming expired rows into a table of `day`, `n_rows` and `last_loaded_at`.

    State is bounded to one row per day in the expiry range, however long the stream runs. The
    number of state partitions is capped because each writes a checkpoint file per micro-batch.
    """
    daily_counts_df = (
        deleted_rows(arrivals, expiry)
        .groupBy(calendar_day(arrivals, expiry).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            F.max(column(load_time_column)).alias("last_loaded_at"),
        )
    )
    with cap_setting(
        arrivals.sparkSession, "spark.sql.shuffle.partitions", _CALENDAR_PARTITIONS
    ):
        return start_overwrite_stream(run, daily_counts_df, table, schedule)
