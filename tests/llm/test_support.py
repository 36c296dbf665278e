"""Test the utilities shared across operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, repeat, sqrt, when

from daysweep.llm.support.batches import (
    flatten_to_bytes,
    map_pooled_groups,
    map_batches,
)
from daysweep.llm.support.components import EDGE_SCHEMA, connected_components
from daysweep.llm.support.scratch import ScratchDir
from daysweep.llm.support.words import hash_strings, sanitize_text, split_words
from daysweep.sources.datasets import create_small_df
from tests.helpers import to_local_path


@given(st.lists(st.text(alphabet="aB é\t\n\v\f\r\x1c\xa0")))
def test_splits_words_on_ascii_whitespace_only(texts):
    vocabulary, codes, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        vocabulary.take(doc_codes).to_pylist()
        for doc_codes in np.split(codes, offsets[1:])[:-1]
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@given(st.lists(st.text(alphabet="ab\0", max_size=5), min_size=1))
def test_hashes_are_equal_iff_strings_are_equal(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert flatten_to_bytes(sliced)[0].tobytes() == "".join(texts).encode()
    hashes = hash_strings(sliced).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts)))


def test_batch_size_is_bounded_and_oversized_row_gets_its_own_batch(spark):
    text_length = when(col("id") == 50, 5000).otherwise(100)
    df = spark.range(100, numPartitions=1).select(
        repeat(lit("x"), text_length).alias("text")
    )
    sizes_df = map_batches(
        df, lambda batch: [[len(batch)], [batch.nbytes]], "n int, size int", 1000
    )
    assert sum(n_rows for n_rows, _ in sizes_df.collect()) == 100
    assert [n_rows for n_rows, n_bytes in sizes_df.collect() if n_bytes > 1000] == [1]


def test_pooled_groups_are_not_split_across_batches(spark):
    df = spark.range(2000).select(floor(sqrt("id")).alias("key"))

    def count_by_key(batch):
        return np.unique(batch["key"].to_numpy(), return_counts=True)

    counts_df = map_pooled_groups(
        df, "key", count_by_key, "key long, count long", pool_bytes=300
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic input with an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert malformed_df.select(sanitize_text("text")).first().text == "a�b"


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_chain_and_large_star(spark, configure, shuffled):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = list(range(-150, 150))
    if shuffled:
        random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with ScratchDir(spark) as scratch:
        components_df = connected_components(edges_df, scratch)
        files = components_df.inputFiles()
        roots = sorted(components_df.collect())
    assert roots == [(node, -150) for node in range(-149, 150)] + [
        (node, 1000) for node in range(1001, 2001)
    ]
    assert spark.conf.get("spark.checkpoint.dir") in files[0]
    assert not to_local_path(files[0]).exists()
