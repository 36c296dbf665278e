"""Mix sources to target weights with Pareto order sampling, using only built-in Spark functions.

A source's target is first filled with full copies of all its documents. For the remainder, each
document gets an inclusion probability p proportional to its importance, and is always selected if p
reaches 1. The others are ranked by u / (1 - u) over p / (1 - p), for a uniform u (Rosén, 1997). The
sample is a prefix of that ranking, sized in words like the target. If its last document would
overshoot, later documents that fit replace it when they bring the total closer to the target.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    nanvl,
    pmod,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daysweep.llm.support.arguments import check_at_least
from daysweep.llm.support.scratch import ScratchDir, materialize
from daysweep.llm.support.windows import sum_before
from daysweep.llm.support.words import word_count

# Importances and sizes are bucketed on a log scale; this resolution gives under 1,000 buckets.
_SIZE_BUCKETS_PER_DOUBLING = 16
_CANDIDATES_PER_SIZE_BUCKET = 16
# Each refinement pass narrows the search for the cutoff rank to one histogram bin.
_HISTOGRAM_BINS = 1024
_REFINEMENT_PASSES = 2


def document_sizes(docs: DataFrame, importance: Column | None = None) -> DataFrame:
    """Materialize doc_id, source, size (in words) and importance for `docs` (doc_id, source, text).

    Null or blank texts have size 0. Importance defaults to log(1 + size), so stubs are less likely
    to be sampled than full articles. Other columns are ignored unless `importance` references them.
    """
    importance_col = lit(None) if importance is None else importance
    sizes = docs.select(
        "doc_id",
        col("source").cast("string"),
        word_count(col("text")).alias("size"),
        importance_col.cast("double").alias("importance"),
    )
    return materialize(
        sizes.withColumn("importance", log1p("size")) if importance is None else sizes
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources, sorted by code point with null last."""
    check_at_least(1, number_of_weights=len(cycle))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[source_index % len(cycle)]
    return sizes.select("source").distinct().select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each `document_sizes` row to include in the mix.

    `budget` times the total word count is allocated to sources by `weights` (source, weight). Each
    target is capped at `max_copies` times the source size, and the excess is redistributed. Each
    source ends up within half a document of its target. Returns doc_id, source, size, source_size,
    target, copies and taken.

    Null is treated as a regular source. Sources without a positive weight and documents with no
    words get no copies. Documents without positive importance rank last. Rows with the same id,
    source and size are selected or skipped together. The result depends on `seed` but not on
    partitioning. Single-partition stages process only one row per source. Empty input returns an
    empty result.
    """
    check_at_least(0, budget=budget)
    check_at_least(1, max_copies=max_copies)
    importance = least(greatest(nanvl("importance", lit(0.0)), lit(1e-9)), lit(1e9))
    docs = sizes.select(
        "doc_id", "source", "size", _source_join_key(), _size_bucket(importance)
    )
    with ScratchDir(sizes.sparkSession) as scratch:
        buckets = scratch.store(
            docs.groupBy("key", "grade").agg(F.sum("size").alias("size"))
        )
        plans = scratch.store(
            _build_sampling_plans(
                buckets, _compute_source_targets(buckets, weights, budget, max_copies)
            )
        )
        rank = _pareto_rank(seed)
        ranked = (
            docs.filter(col("size") > 0).join(plans, "key").withColumn("rank", rank)
        )
        cutoffs = _with_gap_filling_ranks(
            _find_cutoff_ranks(ranked, plans, scratch), ranked, scratch
        )
        plans_with_cutoffs = scratch.store(plans.join(cutoffs, "key", "left"))
        is_sampled = (rank < col("end")) | array_contains("closing", rank)
        extra_copy = coalesce(is_sampled.cast("int"), lit(0))
        copies = when(col("size") > 0, col("whole") + extra_copy).otherwise(0)
        return materialize(
            docs.join(plans_with_cutoffs, "key").select(
                *("doc_id", "source", "size", "source_size", "target"),
                copies.cast("int").alias("copies"),
                (copies * col("size")).alias("taken"),
            )
        )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its `copies` in `mix`."""
    size = word_count(col("text")).alias("size")
    join_key = struct("doc_id", col("source").cast("string").alias("source"), size)
    rows = docs.select(struct("*").alias("row"), join_key.alias("identity"))
    copy_counts = mix.filter(col("copies") > 0).select(
        struct("doc_id", "source", "size").alias("identity"), "copies"
    )
    selected = rows.join(copy_counts.distinct(), "identity")
    return selected.select(inline(array_repeat("row", col("copies"))))


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _size_bucket(value: Column) -> Column:
    bucket_index = F.round(log2(value) * _SIZE_BUCKETS_PER_DOUBLING)
    return F.pow(2.0, bucket_index / _SIZE_BUCKETS_PER_DOUBLING).alias("grade")


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        buckets.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumns(
            {
                "weight": greatest(nanvl("weight", lit(0.0)), lit(0.0)),
                "room": col("source_size") * max_copies,
                "amount": F.sum("source_size").over(Window.partitionBy())
                * float(budget),
            }
        )
    )
    target = least("room", col("level") * col("weight"))
    return _with_water_filling_level(sources, []).select(
        "key", "source_size", target.alias("target")
    )


def _build_sampling_plans(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full copies (`whole`), remaining words (`amount`) and `level`.

    `level` is the inclusion probability per unit of bucketed importance (`grade`).
    """
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    allocations = buckets.join(targets, "key").withColumns(
        {
            "whole": full_copies,
            "amount": col("target") - full_copies * col("source_size"),
            "room": col("size"),
            "weight": col("size") * col("grade"),
        }
    )
    with_level = _with_water_filling_level(allocations, ["key"])
    return with_level.select(
        "key", "source_size", "target", "whole", "amount", "level"
    ).distinct()


def _with_water_filling_level(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the `level` at which min(room, level * weight) sums to the `amount` of each group.

    Rows saturate in order of their capacity (`room`) to weight ratio. Each row yields a candidate
    level, assuming only the preceding rows are saturated. The true level is the maximum of these.
    """
    window = Window.partitionBy(*keys)
    ratio = try_divide("room", "weight")
    allocated = sum_before("room", window.orderBy(ratio.asc_nulls_last(), asc("key")))
    weight_after = sum_before(
        "weight", window.orderBy(ratio.desc_nulls_first(), desc("key"))
    )
    level = try_divide(col("amount") - allocated, col("weight") + weight_after)
    max_level = F.max("level").over(window)
    return df.withColumn("level", level).withColumn(
        "level", coalesce(max_level, lit(0.0))
    )


def _pareto_rank(seed: int) -> Column:
    """Compute q = random odds / inclusion odds, mapped monotonically to [0, 1) as q / (1 + q)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "key", "size"), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    inclusion_prob = least(col("level") * col("grade"), lit(1.0))
    numerator = uniform * (1 - inclusion_prob)
    return least(
        numerator / (numerator + inclusion_prob * (1 - uniform)), lit(1 - 2.0**-53)
    )


def _find_cutoff_ranks(
    ranked: DataFrame, plans: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Find the rank (`end`) at which each source's cumulative word count reaches its `amount`.

    `gap` is the number of words still needed just before that rank. To avoid sorting a whole
    source, rank histograms narrow the search to about a millionth of the rank range.
    """
    docs = _redistribute_sources(ranked)
    rank = col("rank")
    state = plans.filter(col("amount") > 0).select(
        "key", "amount", lit(0).alias("part")
    )
    bins = [
        floor(rank * _HISTOGRAM_BINS**depth) for depth in range(_REFINEMENT_PASSES + 1)
    ]
    for depth, (coarse_bin, fine_bin) in enumerate(pairwise([*bins, rank])):
        binned = docs.withColumns({"part": coarse_bin, "place": fine_bin})
        remaining = binned.join(state, ["key", "part"], "semi") if depth else binned
        histogram = remaining.groupBy("key", "part", "place").agg(
            F.sum("size").alias("size")
        )
        words_before = sum_before("size", Window.partitionBy("key").orderBy("place"))
        state = scratch.store(
            histogram.join(state, ["key", "part"])
            .withColumn("amount", col("amount") - words_before)
            .filter(col("amount") > 0)
            .groupBy("key")
            .agg(F.min("amount").alias("amount"), F.max("place").alias("part"))
        )
    return state.withColumnsRenamed({"amount": "gap", "part": "end"})


def _with_gap_filling_ranks(
    cutoffs: DataFrame, ranked: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add `closing`, the ranks that best fill each gap: the cutoff rank or later ones that fit.

    Each size bucket contributes only a few top-ranked documents, bounding the candidates per source.
    """
    unsampled = _redistribute_sources(
        ranked.join(cutoffs, "key").filter(col("rank") >= col("end"))
    )
    salt = pmod(xxhash64("rank"), lit(_CANDIDATES_PER_SIZE_BUCKET)).alias("lot")
    top_ranks = unsampled.groupBy("key", _size_bucket(col("size")), salt).agg(
        F.min("rank").alias("rank")
    )
    candidates = (
        _redistribute_sources(ranked)
        .join(scratch.store(top_ranks), ["key", "rank"], "semi")
        .groupBy("key", "rank")
        .agg(F.sum("size").alias("size"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("rank", "size"))).alias("queue"))
    )

    def make_state(gap: Column, ranks: Column) -> Column:
        return struct(gap.alias("gap"), ranks.alias("ranks"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = make_state(
            acc["gap"] - doc["size"], array_append(acc["ranks"], doc["rank"])
        )
        return when(doc["size"] <= acc["gap"], updated).otherwise(acc)

    initial = make_state(col("gap"), array().cast("array<double>"))
    greedy_fill = aggregate("queue", initial, add_if_fits)
    cutoff_doc = col("queue")[0]
    is_closer = greedy_fill["gap"] < cutoff_doc["size"] - col("gap")
    fill_ranks = when(is_closer, greedy_fill["ranks"]).otherwise(
        array(cutoff_doc["rank"])
    )
    return cutoffs.join(candidates, "key").select(
        "key", "end", fill_ranks.alias("closing")
    )


def _redistribute_sources(ranked: DataFrame) -> DataFrame:
    """Recompute the join key so Spark does not keep each source in one partition after a join."""
    return ranked.select(_source_join_key(), "rank", "size")
