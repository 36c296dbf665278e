"""Test the full-table report queries on the sample datasets."""

import html
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daysweep.llm import queries, sql
from daysweep.llm.tokens import tokenizer_path
from daysweep.sources.datasets import read_dataset
from tests.compare import assert_same_as_sql

REFERENCE_SQL = {
    queries.near_duplicate_documents: sql.WORD_PAIR_GROUPS_SQL,
    queries.near_duplicate_embeddings: sql.COSINE_GROUPS_SQL,
    queries.repeated_passages: sql.REPEATED_BYTES_SQL,
}


@pytest.fixture
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_as_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_toxicity_accuracy_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(read_dataset(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.005
    assert (
        np.mean([row.predicted for row in held_out if row.toxic and row.quality]) > 0.98
    )
    # A third of the low-quality documents labelled toxic contain no toxic words.
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    rows = predictions_df.join(
        read_dataset(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert {zlib.crc32(b"%d" % row.doc_id) % 3 for row in rows} == {1}
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_extracts_article_text_from_each_page(spark, data_dir):
    pages_df = read_dataset(spark, data_dir, "pages")
    rows = (
        queries.page_articles(spark, data_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert (row.text, row.n_chars) == (
            " ".join(html.unescape(article).split()),
            len(row.text),
        )


def test_source_mix_size_matches_corpus_size(spark, data_dir):
    by_source = queries.source_mix(spark, data_dir).groupBy(
        "source", "target", "source_size"
    )
    rows = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("longest")
    ).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        sum(row.source_size for row in rows)
    )
    assert all(abs(row.taken - row.target) <= row.longest / 2 for row in rows)


def test_token_counts_and_checksums_match_tokenizer(spark, data_dir):
    docs_df = read_dataset(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for row in docs_df.collect()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    n_tokens = sum(map(len, token_ids.values()))
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) < 1.01 * n_tokens / 2048
    assert queries.token_lengths(
        spark, data_dir
    ).first().total_tokens == n_tokens - len(token_ids)
