"""Tests for toxic passage detection at any position in a text. The insults are made-up words."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from daysweep.llm import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from daysweep.llm.toxicity import find_maximal_segments
from daysweep.sources.datasets import create_small_df
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
    make_edge_case_documents_df,
    with_conflicting_columns,
    random_words,
)

INSULTS = ["grawlix", "jarns", "nittles", "quimp"]
STEM = "zorx"
CLEAN_WORDS = random_words(0, 300)


def make_clean_text(seed: int, length: int = 200) -> str:
    return " ".join(random.Random(seed).choices(CLEAN_WORDS, k=length))


def toxic(seed: int) -> str:
    rng = random.Random(seed)
    words = make_clean_text(seed).split()
    for insult in [*rng.sample(INSULTS, 3), STEM + random_words(seed, 1)[0]]:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_small_df(spark, list(rows), "doc_id bigint, toxic int")


COPIED_PASSAGE = " ".join(random_words(77, 30))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    duplicates = [
        f"{toxic(seed)} {COPIED_PASSAGE} {CLEAN_WORDS[0]}" for seed in [1000] * 60
    ]
    texts = [
        *map(make_clean_text, range(400)),
        *map(toxic, range(400, 450)),
        *duplicates,
    ]
    labels_df = make_labels_df(
        spark, ((doc_id, int(doc_id >= 400)) for doc_id in range(len(texts)))
    )
    return fit_toxicity(
        with_conflicting_columns(make_numbered_documents_df(spark, texts)), labels_df
    )


def score_texts(spark, model, texts):
    return sorted(
        score_toxicity(make_numbered_documents_df(spark, texts), model).collect()
    )


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    i, j = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[i:j])) <= 0:
        return []
    return [
        *brute_force_segments(scores, start, i),
        (i, j, total),
        *brute_force_segments(scores, j, end),
    ]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_segments(scores, 0, len(scores))


def test_segment_scan_runs_in_linear_time_with_many_segments():
    assert len(find_maximal_segments([1, -2] * 100_000)) == 100_000


def test_classifies_held_out_documents(spark, model):
    rows = score_texts(
        spark,
        model,
        [*map(make_clean_text, range(500, 600)), *map(toxic, range(600, 700))],
    )
    assert [row.toxic for row in rows] == [False] * 100 + [True] * 100
    assert all(0 <= row.score <= 1 and row.toxic == (row.score >= 0.5) for row in rows)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Grawlix, ¡jarns! nittles quimp"
    last = "QUIMP jarns grawlix quimp."
    text = f"é😀 {make_clean_text(1, 100_000)}\n{first} {make_clean_text(2, 100_000)} {last}"
    (row,) = score_texts(spark, model, [text])
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        last,
    ]
    assert row.p_value <= min(passage.p_value for passage in row.passages)


def test_same_passage_has_higher_p_value_in_longer_text(spark, model):
    short_row, long_row = score_texts(
        spark, model, [f"{make_clean_text(1, n)} quimp" for n in (10, 10_000)]
    )
    assert short_row.p_value < long_row.p_value


def test_flags_unseen_inflections_and_ignores_duplicated_text(spark, model):
    inflected_row, copied_row = score_texts(
        spark, model, [f"{STEM}ish {STEM}ing {STEM}ed", COPIED_PASSAGE]
    )
    assert (inflected_row.toxic, copied_row.score) == (True, 0)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = score_toxicity(make_edge_case_documents_df(spark), model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {(row.score, row.p_value, row.toxic) for row in rows} == {(0, 1, False)}
    mixed_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (4, toxic(1)), (None, toxic(2))])
    )
    assert row_multiset(drop_toxic(mixed_df, model)) == row_multiset(
        make_edge_case_documents_df(spark)
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(4, 0)], [(None, 1), (1, 1), (5, None), (1, 0)]]
)
def test_scores_are_zero_without_usable_labels(spark, labels):
    model = fit_toxicity(
        make_edge_case_documents_df(spark), make_labels_df(spark, labels)
    )
    assert [
        row.score for row in score_texts(spark, model, [toxic(1), EDGE_CASE_ROWS[5][1]])
    ] == [0, 0]


def test_sampling_to_max_labels_still_learns_toxic_words(spark):
    docs_df = make_numbered_documents_df(
        spark, [(make_clean_text if seed % 10 else toxic)(seed) for seed in range(2000)]
    )
    labels_df = make_labels_df(
        spark, ((seed, int(seed % 10 == 0)) for seed in range(2000))
    )
    sampled_vocab, full_vocab = (
        fit_toxicity(docs_df, labels_df, max_labels=n).tokens["key"]
        for n in (500, 2000)
    )
    assert set(INSULTS) < set(sampled_vocab.to_pylist()) < set(full_vocab.to_pylist())


def test_handles_empty_corpus(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]))
    assert (
        score_texts(spark, model, [])
        == drop_toxic(make_documents_df(spark, []), model).collect()
        == []
    )
