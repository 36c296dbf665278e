"""Test near-duplicate groups against a brute-force pairwise comparison of exact shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daysweep import InvalidArgument
from daysweep.llm import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from daysweep.llm.hyperminhash import (
    ShingleSets,
    estimate_jaccard,
    expected_collisions,
    build_shingle_sets,
    compute_sketches,
)
from daysweep.llm.support.arrays import lengths_to_offsets
from tests.helpers import row_multiset, fail_first_task_attempts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_numbered_documents_df,
    make_edge_case_documents_df,
    random_text,
    random_words,
)


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts: list[str], width: int) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(sets[i]), group_ids[i], group_ids[i] == i) for i in range(len(texts))
    ]


def make_sketches(*hash_sets: range) -> np.ndarray:
    hashes = np.concatenate([np.array(hash_set, np.uint64) for hash_set in hash_sets])
    return compute_sketches(
        ShingleSets(hashes, lengths_to_offsets(list(map(len, hash_sets))))
    )


@given(
    st.lists(st.text(alphabet="aAbÉé \n", max_size=20), min_size=1), st.integers(1, 5)
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    exact_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, exact_sets))
    assert [len(hashed_sets[0] & other) for other in hashed_sets] == [
        len(exact_sets[0] & other) for other in exact_sets
    ]


@pytest.mark.parametrize("size", [90, 900, 90_000])
def test_jaccard_estimate_is_within_tolerance(size):
    sketches = make_sketches(range(size), range(size // 9, size + size // 9))
    estimates, _ = estimate_jaccard(sketches[0], size, sketches[1:], np.array([size]))
    assert estimates[0] == pytest.approx(0.8, abs=0.08)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    sketches = make_sketches(
        *(range(start, start + 2000) for start in range(0, 800_000, 2000))
    )
    collision_counts = [
        (sketches[i + 1 :] == sketches[i]).sum(1) for i in range(len(sketches))
    ]
    expected = expected_collisions(2000, np.array([2000]))[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize(("width", "block_bytes"), [(2, 4 << 20), (2, 8000), (5, 8000)])
def test_groups_match_brute_force(spark, monkeypatch, width, block_bytes):
    monkeypatch.setattr(near_duplicates, "_POOL_BYTES", block_bytes // 100)
    borderline_texts = [
        replace_random_words(random_text(1), seed, seed % 9) for seed in range(150)
    ]
    chained_texts = [
        " ".join(random_words(2, 400)[start : start + 100])
        for start in range(0, 300, 9)
    ]
    shared_prefix_texts = [
        f"{random_text(3, 60)} {random_text(seed, 5 + seed % 9)}"
        for seed in range(10, 70)
    ]
    short_texts = [
        "a b c d e",
        "A B C D E F",
        "a b c d",
        "é",
        "É",
        "x",
        " x\n",
        "x x",
        "x x x",
        "",
        "",
    ]
    texts = [
        *borderline_texts,
        *chained_texts,
        *shared_prefix_texts,
        *short_texts,
        *map(random_text, range(80, 99)),
    ]
    random.Random(0).shuffle(texts)
    docs_df = fail_first_task_attempts(make_numbered_documents_df(spark, texts))
    groups_df = near_duplicate_groups(
        docs_df, Similarity(width), block_bytes=block_bytes
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, width)


@pytest.fixture
def n_seats(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each pass."""
    counts = []
    original_map_pooled_groups = near_duplicates.map_pooled_groups

    def count_and_map(df, *args):
        counts.append(df.count())
        return original_map_pooled_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_pooled_groups", count_and_map)
    return counts


def test_templated_pages_avoid_pairwise_block_comparison(spark, n_seats):
    texts = [
        f"{random_text(1, 170)} {random_text(seed, 30)}" for seed in range(2, 2002)
    ]
    texts.append(replace_random_words(texts[0], 1, 1))
    groups_df = near_duplicate_groups(
        make_numbered_documents_df(spark, texts), block_bytes=100_000
    )
    assert groups_df.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (2000, 0)
    ]
    # Each text is compared with the near duplicates, which are paired with every block.
    # Comparing all block pairs would take 38 tile assignments per text.
    assert n_seats[1] / len(texts) <= 2


def test_large_duplicate_group_needs_about_one_tile_assignment_per_distinct_text(
    spark, n_seats
):
    texts = [replace_random_words(random_text(1), seed, 2) for seed in range(2000)] + [
        random_text(1)
    ] * 2000
    groups_df = near_duplicate_groups(
        make_numbered_documents_df(spark, texts), block_bytes=1_600_000
    )
    assert row_multiset(groups_df.select("component_id")) == {(0,): 4000}
    assert sum(n_seats) < 2100


def test_handles_edge_cases(spark):
    groups_df = near_duplicate_groups(make_edge_case_documents_df(spark)).drop(
        "n_shingles"
    )
    assert row_multiset(groups_df) == Counter(
        (doc_id, 4 if doc_id == 5 else doc_id, doc_id != 5)
        for doc_id, _ in EDGE_CASE_ROWS
    )
    expected_df = (
        make_edge_case_documents_df(spark)
        .filter("doc_id IS DISTINCT FROM 5")
        .distinct()
    )
    assert row_multiset(
        drop_near_duplicates(make_edge_case_documents_df(spark))
    ) == row_multiset(expected_df)


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    for parameters in ({"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.5}):
        with pytest.raises(InvalidArgument):
            Similarity(**parameters)
