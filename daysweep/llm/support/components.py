"""Connected components of a distributed graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daysweep.llm.support.arrays import union_sets
from daysweep.llm.support.batches import Columns, map_batches
from daysweep.llm.support.scratch import ScratchDir

EDGE_SCHEMA = "node long, root long"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Convert edges to star form, linking each non-root node to its component's smallest id."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    union_sets(roots, indices[: len(left)], indices[len(left) :])
    is_leaf = ids[roots] != ids
    return ids[is_leaf], ids[roots[is_leaf]]


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge per-task star edges (node, root) until each node points to its component's smallest id.

    Each iteration applies pointer jumping and then contracts edges within each task, so even long
    chains converge quickly. Edges are partitioned by leaf node, never by root. They are
    materialized before each shuffle because a retried task may emit different edges for the same
    components.
    """
    edges_df = scratch.store(
        edges_df.select("node", "root").filter(col("node") != col("root"))
    )
    while (unconverged_df := scratch.store(_find_unconverged_nodes(edges_df))).count():
        relinked_df = edges_df.join(
            unconverged_df.toDF("root", "above"), "root", "left"
        ).select("node", coalesce("above", "root").alias("root"))
        partitioned_df = relinked_df.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        edges_df = scratch.store(
            map_batches(partitioned_df, _contract_edges, EDGE_SCHEMA)
        )
    return edges_df


def _contract_edges(links: pa.RecordBatch) -> Columns:
    return to_star_edges(links["node"].to_numpy(), links["root"].to_numpy())


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have a root and also appear in another edge, with their smallest root."""
    endpoints_df = edges_df.union(edges_df.select("root", lit(None)))
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("root"), count("*").alias("n")
    )
    return degrees_df.filter(col("root").isNotNull() & (col("n") > 1)).drop("n")
