"""Tests for encoding, token counting and sequence packing, using the tokenizer as the reference."""

import os
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when
from tokenizers import Tokenizer

from daysweep import InvalidArgument
from daysweep.llm import (
    length_histogram,
    length_profile,
    length_quantiles,
    pack_pieces,
    packed_sequences,
    token_pieces,
    tokens,
    truncated_totals,
)
from daysweep.llm.packing import OpenBins
from daysweep.llm.support.batches import min_task_count
from daysweep.llm.tokens import Encoder, get_encoder, tokenizer_path
from tests.helpers import row_multiset, fail_first_task_attempts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

TOKENIZER_NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + seed, random_text(seed, seed * seed % 700)) for seed in range(150)),
]
FRAGMENTS = [*"aΣİ1'é.😀\N{COMBINING ACUTE ACCENT}\N{EN QUAD}\xa0\x1c\x85 \t\v\n"]
FRAGMENTS += ["'s", "<|endoftext|>", "\t\v\t"]


@pytest.fixture(scope="module")
def encode():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizers", False)
    tokenizers = {
        name: Tokenizer.from_file(tokenizer_path(name)) for name in TOKENIZER_NAMES
    }
    return (
        lambda text, name=TOKENIZER_NAMES[0]: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_cached_encoding_matches_full_text_encoding(encode, name, texts):
    encoder = get_encoder(tokenizer_path(name))
    expected = [encode(text, name) for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encoder.works_by_word == name.startswith("word")


def test_word_cache_eviction_preserves_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(tokenizer_path())
    for seed in (1, 2, 1, 3, 2):
        assert encoder.encode(pa.array([random_text(seed)]))[0].tolist() == encode(
            random_text(seed)
        )


def test_histogram_statistics_match_raw_lengths(spark, encode):
    lengths = np.sort([len(encode(text)) for _, text in ROWS])
    profile_df = length_profile(
        length_histogram(with_conflicting_columns(make_documents_df(spark, ROWS)))
    )

    def compute_truncated_totals(limit: int) -> tuple:
        tokens_kept = np.minimum(lengths, limit).sum()
        return (lengths > limit).sum(), tokens_kept, lengths.sum() - tokens_kept

    rows = profile_df.collect()
    assert {row.length: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert (
            row.docs_longer,
            row.tokens_kept,
            row.tokens_cut,
        ) == compute_truncated_totals(row.length)
        assert row.quantile == (lengths <= row.length).mean()
        assert (row.total_docs, row.total_tokens) == (len(ROWS), lengths.sum())
    limits = [0, 1, 255, 256, int(lengths[80]), 2048, 10**12]
    assert truncated_totals(profile_df, limits).collect() == [
        (limit, *compute_truncated_totals(limit)) for limit in limits
    ]
    probabilities = [0.001, 0.5, 0.9, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert length_quantiles(profile_df, probabilities).collect() == list(
        zip(probabilities, expected)
    )


def test_handles_empty_corpus(spark):
    profile_df = length_profile(length_histogram(make_documents_df(spark, [])))
    assert truncated_totals(profile_df, [8]).collect() == [(8, 0, 0, 0)]
    assert length_quantiles(profile_df, [0.5]).collect() == [(0.5, None)]
    assert (
        profile_df.collect()
        == pack_pieces(token_pieces(make_documents_df(spark, []))).collect()
        == []
    )


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins, open_fills, fill_by_bin = OpenBins(20, max_open_bins), [], Counter()
    for length in lengths:
        best_fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if best_fill:
            open_fills.remove(best_fill)
        elif len(open_fills) == max_open_bins and length < 20:
            open_fills.remove(max(open_fills))
        open_fills += [best_fill + length] if best_fill + length < 20 else []
        bin_id, offset = bins.place(length)
        assert offset == best_fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


def test_documents_round_trip_through_packed_sequences(spark, encode):
    pieces_df = token_pieces(
        fail_first_task_attempts(
            with_conflicting_columns(make_documents_df(spark, ROWS))
        ),
        capacity=512,
    )
    packed_df = pack_pieces(pieces_df, capacity=512, open_bins=8, shard_pieces=300)
    actual = Counter()
    for sequence in packed_sequences(fail_first_task_attempts(packed_df)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        ends = list(accumulate(piece.length for piece in sequence.pieces))
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]]
        assert len(ids) == sequence.length == ends[-1] <= 512
        for piece, end in zip(sequence.pieces, ends):
            actual[piece.doc_id, piece.piece, *ids[piece.offset : end]] += 1
    expected = Counter(
        (doc_id, piece, *(token for _, token in group))
        for doc_id, text in ROWS
        for piece, group in groupby(
            enumerate([*encode(text), 0]), lambda pair: pair[0] // 512
        )
    )
    assert actual == expected
    assert packed_df.filter("start != piece * 512").isEmpty()


def test_sharded_packing_is_close_to_best_fit_decreasing(spark):
    length = when(col("id") % 3 == 0, 700).otherwise(1 + pmod(F.hash("id"), 1200))
    pieces_df = (
        with_conflicting_columns(spark.range(30_000))
        .withColumn("length", length)
        .drop("id")
    )
    packed_df = pack_pieces(pieces_df, shard_pieces=10_000)
    lengths = sorted(
        (row.length for row in pieces_df.select("length").collect()), reverse=True
    )
    baseline_bins = {
        bin_id for bin_id, _ in map(OpenBins(2048, len(lengths)).place, lengths)
    }
    assert packed_df.select("sequence_id").distinct().count() < 1.005 * len(
        baseline_bins
    )
    assert max(row_multiset(packed_df.select(spark_partition_id())).values()) < 11_000


def test_shards_share_tasks_without_sequence_id_collisions(spark):
    pieces_df = spark.range(5000).withColumn("length", 1 + pmod(F.hash("id"), 2048))
    packed_df = pack_pieces(pieces_df, shard_pieces=10).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert len({row.task for row in rows}) == min_task_count(spark)
    assert sorted(row.id for row in rows) == list(range(5000))
    for _, sequence_rows in groupby(rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*((row.offset, row.length) for row in sequence_rows))
        *starts, end = accumulate(lengths, initial=0)
        assert (list(offsets), end <= 2048) == (starts, True)


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(InvalidArgument):
        pack_pieces(spark.range(1).withColumn("length", lit(length).cast("int")))
