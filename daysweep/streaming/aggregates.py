"""Write the results of a streaming aggregation to a table, one row per key.

Each micro-batch writes totals from the stream's state rather than increments, so replaying a batch
after a restart is idempotent. Cleanup of old versions is deferred by one batch so that in-flight
queries can finish.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from daysweep.errors import InvalidArgument
from daysweep.jobs.delivery import replace_contents
from daysweep.jobs.reclaim import reclaim_storage
from daysweep.jobs.run import Run
from daysweep.streaming.streams import Schedule

SHARD_COLUMN = "shard"

_N_SHARDS_KEY = "shards"


def start_overwrite_stream(
    run: Run, agg_df: DataFrame, table: str, schedule: Schedule
) -> StreamingQuery:
    """Atomically overwrite the table on each micro-batch. Use for a bounded number of keys."""
    if run.ensure_table(table, agg_df.schema).partition_columns:
        raise InvalidArgument(
            f"{table} is partitioned, so it cannot be replaced in one step"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reclaim_storage(run, table, sole_writer=True)
        replace_contents(run, run.table(table), batch_df)

    return (
        schedule.writer(agg_df).outputMode("complete").foreachBatch(write_batch).start()
    )


def start_upsert_stream(
    run: Run, agg_df: DataFrame, table: str, keys: Sequence[str], schedule: Schedule
) -> StreamingQuery:
    """Upsert each micro-batch, rewriting only affected partitions. Use for a growing key set.

    The table is partitioned by SHARD_COLUMN, a hash of the first key. The shard count is taken from
    `spark.sql.shuffle.partitions` on first use and stored as a table property.
    """
    schema = agg_df.withColumn(SHARD_COLUMN, lit(0)).schema
    target = run.ensure_table(table, schema, [SHARD_COLUMN])
    if target.partition_columns != (SHARD_COLUMN,):
        raise InvalidArgument(f"{table} must be partitioned by {SHARD_COLUMN} alone")
    if _N_SHARDS_KEY not in target.notes:
        target = target.with_note(
            _N_SHARDS_KEY, run.spark.conf.get("spark.sql.shuffle.partitions")
        )
    shard = pmod(F.hash(keys[0]), lit(int(target.notes[_N_SHARDS_KEY])))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reclaim_storage(run, table, sole_writer=True)
        updates_df = batch_df.withColumn(SHARD_COLUMN, shard).persist()
        try:
            if shards := [
                row[0] for row in updates_df.select(SHARD_COLUMN).distinct().collect()
            ]:
                existing_df = target.read().filter(col(SHARD_COLUMN).isin(shards))
                join_condition = [
                    existing_df[key].eqNullSafe(updates_df[key]) for key in keys
                ]
                unchanged_df = existing_df.join(updates_df, join_condition, "left_anti")
                replace_contents(run, target, unchanged_df.unionByName(updates_df))
        finally:
            updates_df.unpersist()

    return (
        schedule.writer(agg_df).outputMode("update").foreachBatch(write_batch).start()
    )
