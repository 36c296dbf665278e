"""Test suffix sorting, longest previous factors and repeat removal against brute-force references."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daysweep.llm import find_repeats, remove_repeats
from daysweep.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.helpers import row_multiset, fail_first_task_attempts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_numbered_documents_df,
    make_edge_case_documents_df,
    random_text,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a" * 7, b"ab" * 6]), min_size=21
).map(b"".join)


@given(REPETITIVE_BYTES_STRATEGY, st.integers(8, 21), st.integers(1, 9))
def test_suffix_order_and_longest_previous_factors_match_brute_force(
    text, depth, suffixes_per_doc
):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text) - depth + 1)
    suffixes = [text[i : i + depth] for i in starts]
    doc_indices = starts // suffixes_per_doc
    order, lcp = sort_suffixes(data, starts, depth)
    sorted_suffixes = [suffixes[i] for i in order]
    assert sorted_suffixes == sorted(suffixes)
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    expected = [
        max(
            len(commonprefix([suffix, earlier]))
            for earlier in {b"", *suffixes[: doc_index * suffixes_per_doc]}
        )
        for suffix, doc_index in zip(suffixes, doc_indices)
    ]
    assert (
        longest_previous_factors(data, starts, doc_indices, depth).tolist() == expected
    )


def brute_force_removals(rows: list[tuple], width: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, expected = {}, Counter()
    for doc_id, text in sorted(
        encoded_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first_doc_by_window.setdefault(text[i : i + width], doc_id) != doc_id:
                repeat_mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        expected[doc_id, len(text), spans, retained_bytes] += 1
    return expected


def collect_removals(repeats_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in repeats_df.collect()
    )


def make_overlapping_repeat_rows() -> list[tuple]:
    rng = random.Random(0)
    boilerplate = "é" * 10 + random_text(5, 9)
    texts = [
        replace_random_words(random_text(1), seed, seed % 12) for seed in range(40)
    ]
    texts += [
        f"{random_text(seed, 3)} {boilerplate} {random_text(-seed, 3)} {boilerplate}"
        for seed in range(100, 300)
    ]
    texts += ["".join(rng.choices(["a" * 9, "b", "ab"], k=n)) for n in range(60)]
    texts += [random_text(2)[:size] for size in (49, 50, 51)] + [
        random_text(2)[49:],
        "=" * 70_000,
        "=" * 900,
    ]
    rng.shuffle(texts)
    return [(i * 7 % 290 - 100, text) for i, text in enumerate(texts)]


SMALL_BLOCK_OPTIONS = {"block_bytes": 9000, "part_bytes": 30_000}


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "frequent_count": 2, **SMALL_BLOCK_OPTIONS},
        {"min_bytes": 8, "frequent_count": 5, **SMALL_BLOCK_OPTIONS},
        {"min_bytes": 131, **SMALL_BLOCK_OPTIONS},
    ],
)
def test_removes_byte_windows_seen_in_earlier_documents(spark, options):
    repeats_df = find_repeats(
        fail_first_task_attempts(
            make_documents_df(spark, make_overlapping_repeat_rows())
        ),
        **options,
    )
    assert collect_removals(repeats_df) == brute_force_removals(
        make_overlapping_repeat_rows(), options["min_bytes"]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    chunks = [random_text(1)[i : i + 30] for i in range(0, 600, 30)]
    assert (
        find_repeats(make_numbered_documents_df(spark, [*chunks, random_text(1)]))
        .filter(F.size("spans") > 0)
        .isEmpty()
    )


def test_removal_preserves_utf8_character_boundaries(spark):
    result_df = remove_repeats(
        make_numbered_documents_df(
            spark, [f"¤{random_text(1)}é", f"ä{random_text(1)}è", random_text(1), None]
        )
    )
    assert sorted(result_df.collect()) == [
        (0, f"¤{random_text(1)}é"),
        (1, "äè"),
        (3, ""),
    ]


def test_handles_edge_cases(spark):
    docs_df = make_edge_case_documents_df(spark)
    assert collect_removals(find_repeats(docs_df)) == brute_force_removals(
        EDGE_CASE_ROWS, 50
    )
    assert row_multiset(remove_repeats(docs_df)) == row_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 5").fillna("")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert collect_removals(
        find_repeats(make_documents_df(spark, rows))
    ) == brute_force_removals(rows, 50)
