"""Run NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daysweep.llm.support.arrays import run_start_indices
from daysweep.sources.storage import Storage

MAX_BATCH_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | list]

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply a function to batches of at most `max_bytes`. An oversized row gets its own batch."""
    return map_batch_iterator(
        rows, lambda batches: map(function, batches), schema, max_bytes
    )


def map_batch_iterator(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Like `map_batches`, for a function that keeps state across the batches of a partition."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounded_batches = (
            chunk for batch in batches for chunk in _split_batch(batch, max_bytes)
        )
        for columns in function(bounded_batches):
            yield from pa.table(list(columns), schema=output_schema).to_batches()
        # The worker is reused across tasks, and Arrow would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.table(list(function(group)), schema=output_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, for two DataFrames cogrouped by `key`."""
    ship_package(left.sparkSession)
    output_schema = arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.table(list(function(left_group, right_group)), schema=output_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def map_pooled_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], Columns],
    schema: str,
    pool_bytes: int,
) -> DataFrame:
    """Like `map_groups`, but batch small groups into one call, up to about `pool_bytes`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            if last_group_start := run_start_indices(batch[key].to_numpy())[-1]:
                yield function(
                    pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield function(pa.Table.from_batches(pending))

    return map_batch_iterator(
        rows.repartition(key).sortWithinPartitions(key),
        process_partition,
        schema,
        pool_bytes,
    )


def min_task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep all cores busy until near the end of a stage."""
    return 4 * spark.sparkContext.defaultParallelism


def repartition_round_robin(rows: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Assign integer keys in [0, `n_keys`) round-robin to a session-derived number of partitions.

    Hash partitioning would give some partitions several groups and leave others empty.
    """
    spark = rows.sparkSession
    n_tasks = max(
        min_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(min(n_keys, n_tasks), key)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a flat array as a zero-copy Arrow binary array with one value per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    storage = Storage(spark)
    scratch_dir = storage.scratch_folder()
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    storage.write(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)
    elif batch.num_rows:
        yield batch
