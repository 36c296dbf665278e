"""Spark session and config helpers. Jobs use the caller's session and leave it unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from daysweep.errors import InvalidArgument

# An autoscaling cluster may report only a few cores when a job starts.
_MIN_TASKS = 16


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If `master` is omitted, the spark-submit config applies."""
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    builder = SparkSession.builder.appName("daysweep").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def check_no_ignored_files(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> None:
    """Raise InvalidArgument if the session config or table options would skip corrupt files.

    Skipped rows would be missing from both the copy and the row counts, causing silent data loss.
    """
    normalized_options = {key.lower(): value for key, value in (options or {}).items()}
    session_default = spark.conf.get("spark.sql.files.ignoreCorruptFiles")
    if normalized_options.get("ignorecorruptfiles", session_default).lower() == "true":
        raise InvalidArgument(
            "turn off ignoreCorruptFiles, or a purge may lose rows unnoticed"
        )


@contextmanager
def cap_setting(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric setting at `limit`, restoring the original value on exit."""
    original_value = spark.conf.get(setting, None)
    if int(original_value or spark.conf.get(setting)) <= limit:
        yield
        return
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, original_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Batch partition discovery. The default of one task per partition has a high startup cost."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return cap_setting(spark, setting, estimate_parallelism(spark))


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate how many tasks the cluster can run concurrently."""
    return max(_MIN_TASKS, spark.sparkContext.defaultParallelism)
