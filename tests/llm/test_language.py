"""Test language identification on held-out texts in synthetic languages of a few syllables each."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from daysweep.llm import LanguageModel, fit_languages, identify_languages
from daysweep.llm.language import count_ngrams
from daysweep.sources.datasets import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents_df,
    make_edge_case_documents_df,
    with_conflicting_columns,
)

# The last language is written in two scripts.
DIALECTS = [
    ("aa", "ka ki ko ta ti na ni mo ru"),
    ("bb", "sch ein ung ber lich te na"),
    ("cc", "ol ul el zo zu vo ka ém"),
    ("cc", "ол ул ел зо зу во ка"),
]


def written(syllables: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    )


TRAINING_ROWS = [
    (lang, written(syllables, seed))
    for lang, syllables in DIALECTS
    for seed in range(200)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    noise_rows = [
        (None, "no label"),
        ("dd", None),
        ("dd", "123"),
        *[("aa", TRAINING_ROWS[0][1])] * 50,
    ]
    return fit_languages(
        make_labelled_df(spark, TRAINING_ROWS + noise_rows), sample_per_language=150
    )


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(make_numbered_documents_df(spark, texts), model).collect()
    )


@settings(deadline=None)
@given(st.lists(st.text(alphabet="abЖ漢 1.\n", max_size=12), min_size=1))
def test_ngrams_are_counted_per_word_independently_of_adjacent_texts(texts):
    features, counts, offsets = count_ngrams(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        normalized = "".join(char if char.isalpha() else " " for char in text.lower())
        assert counts[start:end].sum() == sum(
            3 * len(word) + 1 for word in normalized.split()
        )
        single_text_ngrams = count_ngrams(
            pa.array([" ".join(reversed(normalized.split()))])
        )
        assert np.array_equal(
            single_text_ngrams[:2], [features[start:end], counts[start:end]]
        )


def test_identifies_language_of_held_out_texts(spark, model):
    cases = [
        (lang, written(syllables, seed))
        for lang, syllables in DIALECTS
        for seed in range(900, 950)
    ]
    rows = predict_languages(spark, model, [text.upper() for _, text in cases])
    assert [row.nearest for row in rows] == [lang for lang, _ in cases]
    assert sum(row.rejected for row in rows) < 0.1 * len(rows)
    assert model.languages.count("cc") > 1


def test_rejects_unknown_language(spark, model):
    (row,) = predict_languages(spark, model, [written("qwx yph jj ka", 1)])
    assert (row.rejected, row.language, row.nearest in model.languages) == (
        True,
        "und",
        True,
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{written(DIALECTS[0][1], 1, 50)} {written(DIALECTS[1][1], 1, 200_000)}"
    assert predict_languages(spark, model, [text])[0].nearest == "bb"


def test_handles_edge_cases(spark, model):
    rows = identify_languages(make_edge_case_documents_df(spark), model).collect()
    actual = Counter((row.doc_id, row.nearest == "und") for row in rows)
    assert actual == Counter(
        (doc_id, not (text or "").strip()) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(0 <= row.cosine <= 1 for row in rows)
    non_alphabetic_text = "12 \N{COMBINING ACUTE ACCENT} 😀 ²"
    assert predict_languages(spark, model, [non_alphabetic_text]) == [
        (0, "und", 0, True, "und")
    ]


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_labelled_df(spark, TRAINING_ROWS)
    model_a, model_b = (
        fit_languages(df) for df in (docs_df, docs_df.repartition(5, length("text")))
    )
    assert (model_a.languages, model_a.centroids.tobytes()) == (
        model_b.languages,
        model_b.centroids.tobytes(),
    )


def test_handles_ties_single_samples_and_empty_input(spark):
    tied_model = fit_languages(
        make_labelled_df(spark, [("zz", "same"), ("yy", "same"), ("yy", "Same")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [(0, "yy", 1, False, "yy")]
    empty_model = fit_languages(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["word"]) == [
        (0, "und", 0, True, "und")
    ]
    assert predict_languages(spark, empty_model, []) == []
