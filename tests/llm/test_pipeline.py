"""Test that each stage acts on cases injected into the sample corpus and leaves the rest unchanged."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from daysweep.llm.support.scratch import materialize
from daysweep.sources.datasets import read_dataset
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_numbered_documents_df,
    random_text,
    with_conflicting_columns,
)

PASSAGE = random_text(30, 60)
# Synthetic cases: toxic text, a text with an exact and a near duplicate, and a shared passage.
INJECTED_DOCUMENTS = {
    9000: f"{random_text(10, 20)} stupid idiot, worthless pathetic moron",
    9001: random_text(11, 300),
    9002: random_text(11, 300),
    9003: replace_random_words(random_text(11, 300), 1, 3),
    9004: f"{random_text(12)}({PASSAGE}){random_text(13)}",
    9005: f"{random_text(14)}[{PASSAGE}]{random_text(15)}",
}


def test_each_stage_applies_its_transformation(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    edge_cases = [
        (doc_id and doc_id % 1000 + 7000, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    injected_df = make_documents_df(spark, [*INJECTED_DOCUMENTS.items(), *edge_cases])
    sample_df = read_dataset(spark, data_dir, "documents")
    outputs = [
        with_conflicting_columns(
            sample_df.unionByName(injected_df, allowMissingColumns=True)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    docs_df, non_toxic_df, deduplicated_df, repeats_removed_df, mixed_df, packed_df = (
        outputs
    )
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:-1])

    def collect_injected(df) -> dict:
        return dict(df.filter("doc_id >= 9000").select("doc_id", "text").collect())

    assert collect_injected(non_toxic_df) == {
        doc_id: INJECTED_DOCUMENTS[doc_id] for doc_id in range(9001, 9006)
    }
    assert collect_injected(deduplicated_df) == {
        doc_id: INJECTED_DOCUMENTS[doc_id] for doc_id in (9001, 9004, 9005)
    }
    assert collect_injected(repeats_removed_df) == collect_injected(deduplicated_df) | {
        9005: f"{random_text(14)}[]{random_text(15)}"
    }
    assert repeats_removed_df.filter(
        ~col("n_chars").eqNullSafe(F.length("text"))
    ).isEmpty()
    assert row_multiset(mixed_df).keys() < row_multiset(repeats_removed_df).keys()
    assert 1 < max(row_multiset(mixed_df).values()) <= 3
    assert row_multiset(packed_df.filter("piece = 0").select("doc_id")) == row_multiset(
        mixed_df.select("doc_id")
    )


def test_columns_of_any_name_and_type_pass_through(spark, test_data):
    docs_df = make_numbered_documents_df(
        spark, [random_text(1), random_text(2)]
    ).selectExpr(
        "map(doc_id, array(named_struct('a b', NULL + doc_id))) AS `row.text`",
        "CAST(doc_id AS int)",
        "timestamp_seconds(doc_id) AS `when?`",
        "1.50 AS source",
        "text",
    )
    result_df = docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, result_df, str(test_data / "sf0.001")))
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.orderBy("doc_id").collect() == docs_df.orderBy("doc_id").collect()


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_runs_end_to_end(spark, test_data, tmp_path, has_rows):
    sample_df = read_dataset(spark, str(test_data / "sf0.001"), "documents")
    sample_df.filter(lit(has_rows)).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(test_data / "sf0.001" / "labels.parquet", tmp_path)
    sequences_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("sequence_id").sum("length")
    )
    lengths = [length for _, length in sequences_df.collect()]
    assert (bool(lengths), max(lengths, default=2048)) == (has_rows, 2048)
