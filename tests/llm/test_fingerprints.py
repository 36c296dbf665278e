"""Test closed syncmers against their definition, and their context-independence properties."""

import pytest
from pyspark.sql.functions import col, xxhash64

from daysweep.llm import aligned_passages, fingerprint_documents, likeness
from daysweep.llm.fingerprints import fingerprint, syncmer_anchors
from daysweep.sources.datasets import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
    make_edge_case_documents_df,
    random_text,
    random_words,
)


def compare_pairs(spark, pairs):
    left, right = (syncmer_anchors(col(name)) for name in ("one", "other"))
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    anchors_df = pairs_df.select(left, right).toDF("a", "b")
    similarity = likeness(fingerprint(anchors_df.a), fingerprint(anchors_df.b))
    return anchors_df.select(
        similarity, aligned_passages(anchors_df.a, anchors_df.b)
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(6, 2), (3, 1), (12, 4)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    tokens = [*random_words(1, 200), *["again"] * 20, *random_words(2, 3) * 9]
    smers = [tuple(tokens[i : i + s]) for i in range(len(tokens) - s + 1)]
    smers_df = create_small_df(
        spark, smers, ", ".join(f"w{n} string" for n in range(s))
    )
    hashes = [
        row[0]
        for row in smers_df.select(xxhash64(*map(xxhash64, smers_df.columns))).collect()
    ]
    windows = [hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    anchors = (
        fingerprint_documents(
            make_numbered_documents_df(spark, [" ".join(tokens)]), k=k, s=s
        )
        .first()
        .anchors
    )
    assert [anchor.position for anchor in anchors] == expected
    assert (
        max(current - previous for previous, current in zip(expected, expected[1:]))
        <= k - s
    )
    kmers = {tuple(tokens[i : i + k]) for i in expected}
    assert len({anchor.hash for anchor in anchors}) == len(kmers)


def test_similarity_reflects_text_overlap(spark):
    half_overlap = f"{random_text(1, 500)} {random_text(2, 500)}"
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (random_text(1, 1000), other)
        for other in (random_text(1, 1000), half_overlap, random_text(3), None)
    ]
    pairs += [(None, " "), ("a b", "a\nb"), ("a b", "b a"), (cjk_text, cjk_text[1:])]
    expected = [1, 1 / 3, 0, 0, 1, 1, 0, 1]
    assert [row[0] for row in compare_pairs(spark, pairs)] == pytest.approx(
        expected, abs=0.03
    )


def test_aligns_moved_passages_at_their_new_offsets(spark):
    left = f"{random_text(1)} {random_text(2)} {random_text(3)}"
    right = f"{random_text(3)} {random_text(4, 7)} {random_text(1)}"
    moved, unrelated, empty = compare_pairs(
        spark, [(left, right), (left, random_text(5)), (None, left)]
    )
    assert [passage.right_start - passage.left_start for passage in moved[1]] == [
        107,
        -200,
    ]
    assert all(92 <= passage.length <= 100 for passage in moved[1])
    assert unrelated[1] == empty[1] == []


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark, explain):
    rows = fingerprint_documents(make_edge_case_documents_df(spark)).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert (len(rows), fingerprints[1], fingerprints[2], fingerprints[3]) == (
        len(EDGE_CASE_ROWS),
        "",
        "",
        "",
    )
    assert fingerprints[4] == fingerprints[5] != fingerprints[2**63 - 2] != ""
    assert max(anchor.position for row in rows for anchor in row.anchors) > 149_990
    plan = explain(
        fingerprint_documents(spark.range(1).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
