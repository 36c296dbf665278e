"""Apply retention to files outside the catalog, always writing to a new directory."""

from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StringType, StructField, StructType

from daysweep.errors import InvalidArgument
from daysweep.functions.columns import resolve_field
from daysweep.jobs.counting import reconcile_counts, count_rows
from daysweep.operators.exports import (
    DROPPED,
    KEPT,
    PLAY_DAY_FIELDS,
    QUARANTINED,
    classify_lines,
)
from daysweep.operators.rows import deleted_rows, surviving_rows
from daysweep.rules import Expiry
from daysweep.session import check_no_ignored_files
from daysweep.sources.storage import (
    Storage,
    is_within,
    writer_without_success_marker,
    escape_glob,
)


class FolderPurgeCounts(NamedTuple):
    """Input row counts by outcome."""

    kept: int
    deleted: int
    quarantined: int = 0


def purge_folder(
    spark: SparkSession,
    source: str,
    target: str,
    expiry: Expiry,
    file_format: str = "parquet",
) -> FolderPurgeCounts:
    """Write the retained rows of a Parquet or ORC directory to `target`, which must not exist yet.

    The schema is inferred from the files, and `name=value` partition directories are preserved.
    Plain subdirectories are read recursively and flattened; mixed layouts are rejected. The source
    is not modified, and the target is published only after its row count is reconciled.
    """
    if file_format not in ("parquet", "orc"):
        raise InvalidArgument(
            f"{file_format!r} files carry no schema; use parquet or orc"
        )
    check_no_ignored_files(spark)
    storage = Storage(spark)
    source = storage.qualify(source)
    target = storage.qualify(target)
    if not storage.exists(source):
        raise InvalidArgument(f"the source {source} does not exist")
    if is_within(target, source) or is_within(source, target):
        raise InvalidArgument(
            f"the target {target} must lie apart from the source {source}"
        )
    source_df, source_partition_cols = _read_folder(
        spark, source, file_format, expiry.column
    )
    retained_df = surviving_rows(source_df, expiry)

    with storage.publishing(target) as staging_dir:
        n_rows, n_deleted = count_rows(source_df, deleted_rows(source_df, expiry))
        # An empty partitioned write produces no files, which would lose the schema.
        partition_cols = source_partition_cols if n_deleted < n_rows else []
        writer_without_success_marker(retained_df).format(file_format).partitionBy(
            *partition_cols
        ).save(staging_dir)
        written_df = (
            spark.read.format(file_format)
            .schema(source_df.schema)
            .load(escape_glob(staging_dir))
        )
        counts = FolderPurgeCounts(written_df.count(), n_deleted)
        reconcile_counts(source, n_rows, **counts._asdict())
    return counts


def purge_exports(
    lines: DataFrame,
    target: str,
    expiry: Expiry,
    fields: Mapping[str, str] = PLAY_DAY_FIELDS,
) -> FolderPurgeCounts:
    """Classify export lines and write them to a new directory in a single pass.

    Retained lines are parsed into typed columns under `status=kept`. Malformed lines are written
    unchanged under `status=quarantined`. Columns other than `line` are preserved. Both partitions
    are published together after the row counts are reconciled.
    """
    spark = lines.sparkSession
    status = col("status")
    dropped_metrics = Observation()
    check_no_ignored_files(spark)
    classified_df = classify_lines(lines, expiry, fields)
    output_df = classified_df.withColumn(
        "line", when(status == QUARANTINED, col("line"))
    )

    with Storage(spark).publishing(target) as staging_dir:
        observed_df = output_df.observe(
            dropped_metrics, count_if(status == DROPPED).alias("n_lines")
        )
        writer_without_success_marker(
            observed_df.filter(status != DROPPED)
        ).partitionBy("status").parquet(staging_dir)
        written_df = spark.read.schema(output_df.schema).parquet(
            escape_glob(staging_dir)
        )
        n_lines, n_kept, n_quarantined = count_rows(
            lines,
            written_df.filter(status == KEPT),
            written_df.filter(status == QUARANTINED),
        )
        counts = FolderPurgeCounts(
            n_kept, dropped_metrics.get["n_lines"] if n_lines else 0, n_quarantined
        )
        reconcile_counts("export lines", n_lines, **counts._asdict())
        if not n_kept:
            # Write an empty file so that readers can still infer the schema.
            writer_without_success_marker(output_df.drop("status").limit(0)).parquet(
                f"{staging_dir}/status={KEPT}"
            )
    return counts


def _read_folder(
    spark: SparkSession, folder: str, file_format: str, date_column: str
) -> tuple[DataFrame, list[str]]:
    """Read a directory and return its DataFrame and partition column names."""
    partition_cols = _infer_partition_columns(
        Storage(spark).files_under(folder), folder
    )
    # Without schema merging, columns present in only some files would be lost from the output.
    options = {"mergeSchema": True, "recursiveFileLookup": not partition_cols}
    reader = spark.read.format(file_format).options(**options)
    df = reader.load(escape_glob(folder))
    # Read partition values as strings so that a value such as 007 is preserved in output paths.
    string_cols = set(partition_cols) - {resolve_field(df, date_column).name}
    if string_cols:
        schema = [
            (
                StructField(field.name, StringType())
                if field.name in string_cols
                else field
            )
            for field in df.schema
        ]
        df = reader.schema(StructType(schema)).load(escape_glob(folder))
    return df, partition_cols


def _infer_partition_columns(files: frozenset[str], folder: str) -> list[str]:
    """Infer partition columns from `name=value` directories.

    Inconsistent layouts are rejected because Spark would skip the files that do not conform.
    """
    if not files:
        raise InvalidArgument(f"the source {folder} holds no data files")
    example_by_layout = {}
    for path in sorted(files):
        segments = (
            segment.partition("=")
            for segment in path.removeprefix(folder).split("/")[1:-1]
        )
        example_by_layout[
            tuple(unquote(name) if sep else None for name, sep, _ in segments)
        ] = path
    if not any(map(any, example_by_layout)):
        return []
    layout, *other_layouts = example_by_layout
    if other_layouts or None in layout:
        examples = " and ".join(example_by_layout.values())
        raise InvalidArgument(
            f"the subfolders of {folder} follow no single pattern: {examples}"
        )
    return list(layout)
