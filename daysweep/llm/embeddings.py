"""Group near-duplicate embeddings using an exact dual-tree search over cover trees.

The top level of the tree is distributed across the cluster. A large label is partitioned into cells
around sampled centres, and a large cell into shards. Each vector is sent only to the cells that
cannot be pruned using their centres and covering radii. Each shard pair is one bounded task, which
builds the lower levels and returns link counts and a spanning forest instead of all matching pairs.

An exact search can prune little when vectors are spread uniformly over many dimensions. The work
per label is then quadratic in its size, although each task stays bounded.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from daysweep.llm.cover_tree import TOLERANCE, CoverForest, chord_distance, l2_normalize
from daysweep.llm.support.arguments import check_at_least, check_fraction
from daysweep.llm.support.arrays import lengths_to_offsets, run_slices, union_sets
from daysweep.llm.support.batches import Columns, map_groups, map_batch_iterator
from daysweep.llm.support.components import connected_components
from daysweep.llm.support.scratch import ScratchDir, materialize

# Caps the collected and broadcast sample. Fewer centres reduce pruning but do not affect results.
MAX_CENTRES = 2048

_NO_CENTRE = -1
_BATCH_BYTES = 1 << 20
_PASSTHROUGH_COLUMNS = ["space", "node", "copies", "vector"]
_CELL_ASSIGNMENT_SCHEMA = (
    "space string, node long, copies long, vector array<double>, cell int"
)


class _Cells(NamedTuple):
    """The IDs and centres of the top-level nodes in one vector space."""

    numbers: np.ndarray
    centres: np.ndarray


def embedding_groups(
    embeddings_df: DataFrame, *, least_cosine: float = 0.93, shard_vectors: int = 4096
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `least_cosine`. `component_id` is the smallest ID in the connected component, and
    `kept` is true only for that ID.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no
    label or ID. Identical vectors, including duplicate rows, are deduplicated before comparison and
    count as linked to each other. Other columns are ignored. Empty input produces empty output.
    """
    check_fraction(least_cosine=least_cosine)
    check_at_least(2, shard_vectors=shard_vectors)
    vectors_df = _with_space_and_digest(embeddings_df)
    with ScratchDir(embeddings_df.sparkSession) as scratch:
        distinct_df = scratch.store(
            vectors_df.filter(isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("space", "vector")),
            )
        )
        tiles_df = _replicate_to_shard_pairs(
            distinct_df.select(*_PASSTHROUGH_COLUMNS),
            least_cosine,
            shard_vectors,
            scratch,
        )
        schema = "node long, root long, n_links long"
        links_df = scratch.store(
            map_groups(
                tiles_df,
                ["space", "one", "other"],
                partial(_link_similar_pairs, least_cosine),
                schema,
            )
        )
        degrees_df = scratch.store(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )
        components_df = (
            distinct_df.select("digest", "node", "copies")
            .join(degrees_df, "node", "left")
            .join(connected_components(links_df, scratch), "node", "left")
        )
        n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
        component_id = coalesce("root", "node", "vec_id")
        return materialize(
            vectors_df.join(components_df, "digest", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _with_space_and_digest(embeddings_df: DataFrame) -> DataFrame:
    """Add the blocking key `space` (dimension and label), and a 128-bit `digest` for valid rows."""
    vector = col("embedding").cast("array<double>")
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long"),
        concat(F.size(vector), lit(":"), col("label").cast("string")).alias("space"),
        vector.alias("vector"),
    )
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("space")
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )
    hashes = (
        xxhash64(lit(salt), "space", "vector").alias(salt) for salt in ("high", "low")
    )
    return vectors_df.withColumn("digest", when(is_valid, struct(*hashes)))


def _replicate_to_shard_pairs(
    vectors_df: DataFrame, least_cosine: float, shard_vectors: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate each vector to every shard pair (`one`, `other`) in which it may have a link."""
    cells_broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        _sample_cells(vectors_df, shard_vectors)
    )
    assigned_df = scratch.store(
        map_batch_iterator(
            vectors_df,
            partial(_assign_nearest_cell, cells_broadcast),
            f"{_CELL_ASSIGNMENT_SCHEMA}, chord double",
            _BATCH_BYTES,
        )
    )
    cell_stats_df = scratch.store(
        assigned_df.groupBy("space", "cell").agg(
            ceil(count("*") / shard_vectors).alias("n_shards"),
            F.max("chord").alias("radius"),
        )
    )
    radii = np.zeros(MAX_CENTRES)
    for row in cell_stats_df.filter(col("cell") != _NO_CENTRE).collect():
        radii[row.cell] = row.radius

    def build_shard_id(shard_index: Column) -> Column:
        return shiftleft(col("cell").cast("long"), 32) + shard_index

    find_candidates = partial(
        _find_candidate_cells, cells_broadcast, radii, chord_distance(least_cosine)
    )
    candidates_df = map_batch_iterator(
        assigned_df,
        find_candidates,
        f"{_CELL_ASSIGNMENT_SCHEMA}, visits array<int>",
        _BATCH_BYTES,
    )
    replicated_df = (
        candidates_df.join(cell_stats_df, ["space", "cell"])
        .withColumn("home", build_shard_id(pmod(F.hash("node"), col("n_shards"))))
        .select(*_PASSTHROUGH_COLUMNS, "home", explode("visits").alias("cell"))
        .join(cell_stats_df, ["space", "cell"])
        .withColumn("number", explode(sequence(lit(0), col("n_shards") - 1)))
    )
    shard_pair = col("home"), build_shard_id(col("number"))
    return replicated_df.select(
        *_PASSTHROUGH_COLUMNS,
        "home",
        least(*shard_pair).alias("one"),
        greatest(*shard_pair).alias("other"),
    )


def _sample_cells(vectors_df: DataFrame, shard_vectors: int) -> dict[str, _Cells]:
    node_hash = xxhash64("node")
    sample_df = (
        vectors_df.filter(pmod(node_hash, lit(shard_vectors)) == 0)
        .orderBy(node_hash)
        .limit(MAX_CENTRES)
    )
    sample = sample_df.toArrow()
    indexed_sample = sample.append_column(
        "number", pa.array(np.arange(sample.num_rows))
    )
    return {
        space: _Cells(table["number"].to_numpy(), _to_unit_vectors(table))
        for space, table in _group_by_space(indexed_sample)
    }


def _group_by_space(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, pa.Table]]:
    sorted_table = pa.table(table).sort_by("space")
    spaces = sorted_table["space"].to_numpy()
    return ((spaces[group.start], sorted_table[group]) for group in run_slices(spaces))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return l2_normalize(values.reshape(table.num_rows, -1))


def _split_batches_by_space(
    cells_by_space: dict[str, _Cells], portions: Iterator[pa.RecordBatch]
) -> Iterator[tuple[_Cells | None, pa.Table]]:
    """Yield (cells, rows) per space in each batch, grouping spaces without centres under None."""
    for batch in portions:
        has_centres = pc.is_in(
            batch["space"], pa.array(cells_by_space, batch["space"].type)
        )
        yield None, pa.table(batch.filter(pc.invert(has_centres)))
        for space, table in _group_by_space(batch.filter(has_centres)):
            yield cells_by_space[space], table


def _assign_nearest_cell(
    shared: Broadcast, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each vector to the cell with the nearest centre."""
    for cells, table in _split_batches_by_space(shared.value, portions):
        if cells is None:
            yield *table.columns, np.full(len(table), _NO_CENTRE), np.zeros(len(table))
        else:
            cosines = _to_unit_vectors(table) @ cells.centres.T
            yield *table.columns, cells.numbers[cosines.argmax(1)], chord_distance(
                cosines.max(1)
            )


def _find_candidate_cells(
    shared: Broadcast,
    radii: np.ndarray,
    reach: float,
    portions: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """List the cells that may contain a match for each vector.

    A cell is a candidate if both its covering ball and the hyperplane separating it from the
    vector's own cell are within distance `reach` of the vector.
    """
    for cells, table in _split_batches_by_space(shared.value, portions):
        passthrough = table.select([*_PASSTHROUGH_COLUMNS, "cell"]).columns
        if cells is None:
            yield *passthrough, [[_NO_CENTRE]] * len(table)
            continue
        home_indices = np.searchsorted(cells.numbers, table["cell"].to_numpy())
        cosines = _to_unit_vectors(table) @ cells.centres.T
        within_ball_bound = (
            chord_distance(cosines) <= radii[cells.numbers] + reach + TOLERANCE
        )
        cosine_margin = cosines[np.arange(len(table)), home_indices, None] - cosines
        within_plane_bound = (
            cosine_margin
            <= reach * chord_distance(cells.centres[home_indices] @ cells.centres.T)
            + TOLERANCE
        )
        is_candidate = within_ball_bound & within_plane_bound
        candidate_cells = cells.numbers[np.nonzero(is_candidate)[1]]
        yield *passthrough, pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(1)), candidate_cells
        )


def _link_similar_pairs(least_cosine: float, tile: pa.Table) -> Columns:
    """Compute link counts and components of similar vectors within one shard or between two."""
    in_first_shard = tile["home"].to_numpy() == tile["one"].to_numpy()
    parts = [np.flatnonzero(in_first_shard)]
    if tile["one"][0] != tile["other"][0]:
        parts.append(np.flatnonzero(~in_first_shard))
    if len(tile) < 2 or not all(map(len, parts)):
        return [], [], []
    forest = CoverForest(_to_unit_vectors(tile), parts)

    # Each node is a contiguous range of `forest.order`, so links are summed with a difference array.
    ends = forest.first + forest.size
    cumulative_copies = lengths_to_offsets(tile["copies"].to_numpy()[forest.order])
    copies_per_node = cumulative_copies[ends] - cumulative_copies[forest.first]
    links_per_node = np.zeros(len(ends), np.int64)
    roots = np.arange(len(tile))
    for left, right in forest.close_nodes(0, len(parts) - 1, least_cosine):
        np.add.at(links_per_node, left, copies_per_node[right])
        np.add.at(links_per_node, right, copies_per_node[left])
        union_sets(roots, forest.first[left], forest.first[right])
    n_links = _accumulate_over_ranges(links_per_node, forest.first, ends, len(tile))
    connected_to_previous = np.flatnonzero(
        _accumulate_over_ranges(links_per_node, forest.first + 1, ends, len(tile))
    )
    union_sets(roots, connected_to_previous, connected_to_previous - 1)

    ids = tile["node"].to_numpy()[forest.order]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return ids[n_links > 0], min_ids[roots[n_links > 0]], n_links[n_links > 0]


def _accumulate_over_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """For each index, sum the values whose [start, end) range contains it."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, values)
    np.subtract.at(deltas, ends, values)
    return np.cumsum(deltas[:-1])
