"""Test source targets against iterative reallocation, and samples against inclusion probabilities."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from daysweep.llm import cyclic_weights, document_sizes, mix_sources, mixed_documents
from daysweep.llm.support.scratch import ScratchDir
from daysweep.sources.datasets import create_small_df
from tests.helpers import row_multiset
from tests.llm.corpus import make_documents_df, make_edge_case_documents_df


def make_sizes_df(
    spark, n_docs: int, source_expr: str, size_expr: str, importance_expr: str = "1.0"
):
    return spark.range(n_docs).selectExpr(
        "id AS doc_id",
        f"CAST({source_expr} AS string) AS source",
        f"CAST({size_expr} AS long) AS size",
        f"CAST({importance_expr} AS double) AS importance",
    )


def mix(sizes_df, **options):
    return mix_sources(sizes_df, cyclic_weights(sizes_df, [1, 2, 3]), **options)


def reference_targets(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    remaining = budget * sum(sizes.values())
    while weights:
        size_per_weight = remaining / sum(weights.values())
        allocations = {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


SOURCES_EXPR = "array('b', 'a', 'Z', '', NULL, 'é', '😀', '～', 'hot')"
SKEWED_SOURCE_EXPR = f"get({SOURCES_EXPR}, least(CAST(log(2.4, id + 1) AS int), 8))"


@pytest.mark.parametrize("budget", [0, 0.05, 1, 5])
def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, budget):
    rows = mix(
        make_sizes_df(spark, 6000, SKEWED_SOURCE_EXPR, "id * id % 97"), budget=budget
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes, budget)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=48.01)
    for row in filter(lambda row: row.size, rows):
        assert (row.source_size, row.taken) == (
            source_sizes[row.source],
            row.copies * row.size,
        )
        assert abs(row.copies - row.target / row.source_size) < 1


def test_samples_shorter_documents_when_long_one_would_overshoot_target(spark):
    sizes_df = make_sizes_df(spark, 4000, "id % 20", "IF(id < 20, 5000, 1 + id DIV 20)")
    totals_df = (
        mix(sizes_df.union(sizes_df), budget=0.3)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        abs(sampled_size - target) <= 20
        for _, target, sampled_size in totals_df.collect()
    )


def test_samples_long_document_when_it_gets_closer_to_target(spark):
    sizes_df = make_sizes_df(spark, 11, "'one'", "IF(id = 0, 1000, 1)")
    assert mix(sizes_df, budget=0.9).where("doc_id = 0").first().copies == 1


def test_samples_documents_in_proportion_to_importance(spark):
    sizes_df = make_sizes_df(
        spark, 40_000, "'one'", "10", "get(array(1, 2, 4, 100), CAST(id % 4 AS int))"
    )
    counts_df = mix(sizes_df, budget=0.6).groupBy(col("doc_id") % 4).sum("copies")
    counts = [count for _, count in sorted(counts_df.collect())]
    assert (sum(counts), counts[3]) == (24_000, 10_000)
    assert counts[:3] == pytest.approx([2000, 4000, 8000], abs=150)


def test_sample_depends_only_on_seed(spark, configure):
    sizes_df = make_sizes_df(spark, 3000, "id % 4", "1 + id % 50")
    baseline = row_multiset(mix(sizes_df))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        row_multiset(mix(sizes_df.repartition(7)))
        == baseline
        != row_multiset(mix(sizes_df, seed=1))
    )


def test_handles_missing_or_invalid_weights_and_importances(spark):
    importance_expr = "get(array(1, NULL, -1, double('NaN')), id DIV 100)"
    sizes_df = make_sizes_df(spark, 400, "id % 4", "1", importance_expr)
    weight_rows = [("0", 1.0), ("1", None), ("2", -1.0)]
    weights_df = create_small_df(spark, weight_rows, "source string, weight double")
    sampled = (
        mix_sources(sizes_df, weights_df, budget=0.05).where("copies > 0").collect()
    )
    assert (len(sampled), {(row.source, row.doc_id < 100) for row in sampled}) == (
        20,
        {("0", True)},
    )


def test_handles_edge_cases_without_python_udfs(spark, explain, monkeypatch):
    plans, original_store = [], ScratchDir.store

    def explain_and_store(scratch, df):
        plans.append(explain(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchDir, "store", explain_and_store)
    docs_df = make_edge_case_documents_df(spark).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_df = mixed_documents(docs_df, mix(document_sizes(docs_df), budget=2))
    non_blank_rows = row_multiset(docs_df.where(col("text").rlike(r"\S")))
    assert row_multiset(mixed_df) == non_blank_rows + non_blank_rows
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "InArrow")
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, []).withColumn("source", lit("one"))
    assert mixed_documents(docs_df, mix(document_sizes(docs_df))).collect() == []
