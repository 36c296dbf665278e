"""Read plain-text files, such as legacy logs and raw exports, as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from daysweep.sources.storage import Storage, escape_glob


def read_lines(spark: SparkSession, path: str, as_one_text: bool = False) -> DataFrame:
    """Recursively read a path or glob as `file`, `line_no` (1-based), `line` rows.

    Lines are split only on LF and are not trimmed. With `as_one_text`, numbering continues across
    files in name order.

    Large files are read as parallel blocks. Lines are numbered within each block and then shifted
    by a per-block offset, so the window processes one row per block instead of every line. Lines
    are materialized first because their positions depend on how the files are split. Offsets are
    materialized so that Spark knows their size and can broadcast them if they are small enough.
    """
    scratch_dir = Storage(spark).scratch_folder()
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    indexed_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    lines_df = _materialize(indexed_df, f"{scratch_dir}/lines")

    block_window = Window.partitionBy(*([] if as_one_text else ["file"])).orderBy(
        "file", "block"
    )
    last_line_no = F.sum("n_lines").over(block_window)
    offsets_df = (
        lines_df.groupBy("file", "block")
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select("file", "block", (last_line_no - col("last_position")).alias("offset"))
    )
    joined_df = lines_df.join(
        _materialize(offsets_df, f"{scratch_dir}/blocks"), ["file", "block"]
    )
    return joined_df.select(
        "file", (col("position") + col("offset")).alias("line_no"), "line"
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
