"""Group near-duplicate documents with HyperMinHash LSH, verifying matches on full shingle sets.

Documents that share a band are candidates. Buckets are never capped or expanded into pairs.
Instead, candidates are compared in tiles of bounded size, which emit only a spanning forest:

1. Identical shingle sets are deduplicated, so any number of exact copies costs one row.
2. Each candidate is assigned to a hub, the most central document in any of its buckets. A hub's
   members are hashed into blocks, and each block is compared with the hub. This connects a group
   of near-duplicates in linear time.
3. Candidates that are not yet connected or compared are verified in tiles of two blocks each. Those
   with too many unique shingles to match, such as pages that share a template, are pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from daysweep.llm import hyperminhash
from daysweep.llm.hyperminhash import N_REGISTERS, REGISTER_TYPE, build_shingle_sets
from daysweep.llm.similarity import Similarity, find_spanning_edges
from daysweep.llm.support.arguments import check_at_least
from daysweep.llm.support.arrays import mix64, segment_sums
from daysweep.llm.support.batches import (
    Columns,
    to_binary_array,
    map_pooled_groups,
    map_batches,
)
from daysweep.llm.support.components import EDGE_SCHEMA, connected_components
from daysweep.llm.support.scratch import ScratchDir, materialize
from daysweep.llm.support.words import sanitize_text

_SKETCH_BYTES = N_REGISTERS * REGISTER_TYPE.itemsize
_POOL_BYTES = 1 << 18
# Blocks may shrink by up to this factor when the other side is also small, so replication is cheap.
_SMALL_BLOCKS_PER_BLOCK = 32
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, n_bytes long, high long, low long, sketch binary"
)
_DIGEST_COLUMNS = ["high", "low"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the connected component, and only that document is `kept`.
    Texts are never truncated. Rows with a null or blank text or a null id match nothing and are
    kept; a null id gets a null component. Duplicate rows get the same result. Different texts with
    the same id may merge their groups. Other columns are ignored. Empty input returns an empty
    result.

    Each task holds at most about two blocks of text, of `block_bytes` each.
    """
    check_at_least(1, block_bytes=block_bytes)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.store(
            map_batches(texts, partial(_sketch_documents, similarity), _SKETCH_SCHEMA)
        )
        can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        canonical_ids = scratch.store(
            sketches.filter(can_match)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("doc_id").alias("doc_id"))
        )
        deduped = sketches.join(canonical_ids, ["doc_id", *_DIGEST_COLUMNS], "semi")
        candidates = _with_hubs(
            _find_lsh_candidates(deduped, similarity.band_width, scratch), scratch
        )
        components = _verified_components(
            candidates, texts, similarity, block_bytes, scratch
        )

        component_id = when(can_match, coalesce("root", "node")).otherwise(
            col("doc_id")
        )
        return materialize(
            sketches.join(
                canonical_ids.withColumnRenamed("doc_id", "node"),
                _DIGEST_COLUMNS,
                "left",
            )
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` keeps, with all their columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    kept_ids = near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "semi"
    )
    first_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    return (
        rows.groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
        .union(docs.filter(isnull("doc_id")))
    )


def _sketch_documents(similarity: Similarity, docs: pa.RecordBatch) -> Columns:
    sets = build_shingle_sets(docs["text"], similarity.shingle_words)
    registers = hyperminhash.compute_sketches(sets).ravel()
    n_bytes = pc.binary_length(docs["text"]).to_numpy() + _SKETCH_BYTES
    high, low = (
        segment_sums(mix64(hashes), sets.offsets)
        for hashes in (sets.hashes, ~sets.hashes)
    )
    sketches = to_binary_array(registers, np.arange(docs.num_rows + 1) * N_REGISTERS)
    return (
        docs["doc_id"],
        sets.sizes,
        n_bytes,
        high.view(np.int64),
        low.view(np.int64),
        sketches,
    )


def _find_lsh_candidates(
    sketches: DataFrame, band_width: int, scratch: ScratchDir
) -> DataFrame:
    """Find documents that share LSH `buckets`. `reach` is the total size of those buckets."""
    band_bytes = band_width * REGISTER_TYPE.itemsize
    band = explode(sequence(lit(0), lit(N_REGISTERS // band_width - 1)))
    bucket = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    entries = sketches.withColumn("band", band).withColumn("bucket", bucket)
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    return scratch.store(
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            *(F.max(name).alias(name) for name in ("n_bytes", "n_shingles")),
            F.sum("count").alias("reach"),
            collect_set("bucket").alias("buckets"),
        )
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


def _with_hubs(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    entries = _explode_buckets(candidates)
    bucket_hubs = entries.groupBy("bucket").agg(
        F.max(struct("reach", "doc_id")).alias("leader")
    )
    return scratch.store(
        entries.join(scratch.store(bucket_hubs), "bucket")
        .groupBy("doc_id", "n_bytes", "n_shingles")
        .agg(
            F.max("leader")["doc_id"].alias("hub"),
            collect_list("bucket").alias("buckets"),
        )
    )


def _with_total_bytes(
    candidates: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Add `total`, the sum of `n_bytes` over candidates with the same `key`."""
    totals = candidates.groupBy(key).agg(F.sum("n_bytes").alias("total"))
    return candidates.join(scratch.store(totals), key)


def _n_blocks(total: Column, other_bytes: Column, block_bytes: int) -> Column:
    """Compute the block count. Sizing blocks to the other side at most doubles the shuffle size."""
    min_bytes = lit(block_bytes / _SMALL_BLOCKS_PER_BLOCK)
    return ceil(total / least(greatest(other_bytes, min_bytes), lit(block_bytes)))


def _assign_block(other_bytes: Column, block_bytes: int) -> Column:
    return pmod(xxhash64("doc_id"), _n_blocks(col("total"), other_bytes, block_bytes))


def _verified_components(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    deduped = texts.join(candidates, "doc_id", "semi").distinct()
    candidate_texts = scratch.store(
        deduped.withColumn("row", monotonically_increasing_id())
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.distinct().join(candidate_texts, "doc_id")
        find_edges = partial(find_spanning_edges, similarity)
        return map_pooled_groups(
            tiles.drop("row"), "tile", find_edges, EDGE_SCHEMA, _POOL_BYTES
        )

    tile = xxhash64("hub", _assign_block(lit(0), block_bytes))
    members = _with_total_bytes(candidates, "hub", scratch).withColumn("tile", tile)
    hub_tiles = members.select("tile", explode(array("doc_id", "hub")).alias("doc_id"))
    components = connected_components(
        verify_tiles(hub_tiles.withColumn("root", col("doc_id"))), scratch
    )
    large_hub_docs = members.filter(
        col("total") > block_bytes / _SMALL_BLOCKS_PER_BLOCK
    )
    scored = members.join(
        _compute_outlier_levels(large_hub_docs, candidate_texts, similarity),
        "doc_id",
        "left",
    )
    cohorts = _with_total_bytes(
        _assign_cohorts(scored, components, scratch), "cohort", scratch
    )
    cohort_edges = verify_tiles(
        _replicate_to_blocks(_replicate_to_cohorts(cohorts, scratch), block_bytes)
    )
    return connected_components(components.union(cohort_edges), scratch)


def _compute_outlier_levels(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Score each candidate from 0 to 2 by its unique shingles, which no other candidate contains.

    If r is a set's ratio of unique to shared shingles, two sets can reach a threshold t only if
    their r values sum to at most (1 - t) / t. `oddity` is 2 if r exceeds that bound, 1 if it only
    exceeds half of it, and 0 otherwise.
    """

    def explode_shingles(docs: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(docs["text"], similarity.shingle_words)
        return sets.hashes.view(np.int64), docs["row"].to_numpy().repeat(sets.sizes)

    candidate_texts = texts.join(candidates.select("doc_id", "n_shingles"), "doc_id")
    shingles = map_batches(
        candidate_texts.select("row", "text"),
        explode_shingles,
        "shingle long, row long",
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("row").alias("row")
    )
    unique_counts = doc_freqs.filter(col("n") == 1).groupBy("row").count()

    n_unique = coalesce("count", lit(0))
    ratio = similarity.ratio
    scaled_unique = n_unique * ratio.numerator
    bound = (col("n_shingles") - n_unique) * (ratio.denominator - ratio.numerator)
    level = (2 * scaled_unique > bound).cast("int") + (scaled_unique > bound).cast(
        "int"
    )
    return (
        candidate_texts.join(unique_counts, "row", "left")
        .groupBy("doc_id")
        .agg(F.min(level).alias("oddity"))
    )


def _assign_cohorts(
    members: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Split each hub's members by outlier level and by whether they are in the hub's component.

    Documents with the same `met` value have already been compared in the same tile.
    """
    hub_roots = components.toDF("hub", "hub_root")
    with_roots = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    root = coalesce("root", "doc_id")
    return scratch.store(
        with_roots.join(hub_roots, "hub", "left").select(
            *("doc_id", "n_bytes", "buckets", "oddity"),
            root.alias("root"),
            col("tile").alias("met"),
            xxhash64("hub", root == coalesce("hub_root", "hub"), "oddity").alias(
                "cohort"
            ),
        )
    )


def _replicate_to_cohorts(cohorts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Emit each document once per cohort that may contain an unverified match for it."""

    def value_if_constant(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(name)

    def needs_comparison(other: Column) -> Column:
        is_resolved = other["root"].eqNullSafe(col("root")) | other["met"].eqNullSafe(
            col("met")
        )
        return ~is_resolved & (coalesce(other["oddity"] + col("oddity"), lit(0)) < 2)

    def to_target(other: Column) -> Column:
        return struct(
            *(other[name].alias(f"their_{name}") for name in ("cohort", "total"))
        )

    entries = _explode_buckets(cohorts)
    summary = struct(
        "cohort", *map(value_if_constant, ("total", "root", "met", "oddity"))
    )
    summaries = entries.groupBy("bucket", "cohort").agg(summary.alias("summary"))
    bucket_cohorts = summaries.groupBy("bucket").agg(
        collect_list("summary").alias("present")
    )
    return (
        entries.join(scratch.store(bucket_cohorts), "bucket")
        .withColumn("open", transform(F.filter("present", needs_comparison), to_target))
        .groupBy("doc_id", "root", "cohort", "total")
        .agg(array_distinct(flatten(collect_set("open"))).alias("open"))
        .select("doc_id", "root", "cohort", "total", inline("open"))
    )


def _replicate_to_blocks(replicas: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document to one tile for every block of its target cohort."""
    n_target_blocks = _n_blocks(col("their_total"), col("total"), block_bytes)
    replicas = replicas.withColumn(
        "block", _assign_block(col("their_total"), block_bytes)
    )
    replicas = replicas.withColumn(
        "their_block", explode(sequence(lit(0), n_target_blocks - 1))
    )
    block_keys = xxhash64("cohort", "block"), xxhash64("their_cohort", "their_block")
    tile = xxhash64(least(*block_keys), greatest(*block_keys))
    return replicas.select(tile.alias("tile"), "doc_id", "root")
