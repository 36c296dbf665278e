"""Fingerprint documents with closed syncmers, using only built-in Spark functions.

A k-mer is k consecutive tokens. It is a closed syncmer if its first or last s-mer has the minimum
hash (Edgar, 2021). Selection depends only on the k-mer itself, so a passage produces the same
anchors regardless of its position. About 2 in k - s + 1 k-mers are anchors, and any passage of
2 k - s - 1 tokens contains at least one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    get,
    least,
    lit,
    lpad,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daysweep.llm.support.arguments import check_at_least

KMER_TOKENS = 6
SMER_TOKENS = 2

# Thai, Japanese kana and Chinese do not separate words with spaces, so each character is a token.
_UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}]"
_DIGITS = 8


def fingerprint_documents(
    docs: DataFrame, *, k: int = KMER_TOKENS, s: int = SMER_TOKENS
) -> DataFrame:
    """Fingerprint each row of `docs` (doc_id, text), returning (doc_id, anchors, fingerprint).

    Text is never truncated and no shuffle is required. Null or blank text produces no anchors and
    an empty fingerprint. Null and duplicate IDs are preserved and extra columns are ignored. Empty
    input produces empty output.
    """
    doc_anchors = docs.select(
        "doc_id", syncmer_anchors(col("text"), k, s).alias("anchors")
    )
    return doc_anchors.withColumn("fingerprint", fingerprint(col("anchors")))


def syncmer_anchors(text: Column, k: int = KMER_TOKENS, s: int = SMER_TOKENS) -> Column:
    """Return the text's closed syncmers in order, as structs of token `position` and 64-bit `hash`.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. Text too short to contain
    a syncmer is hashed as a single anchor, so short texts can still be distinguished.
    """
    check_at_least(1, s=s)
    check_at_least(s + 2, k=k)

    def build_anchors(tokens: Column) -> Column:
        def hash_smer(start: Column) -> Column:
            return xxhash64(*(tokens[start + offset] for offset in range(s)))

        syncmers = _evaluate_once(
            transform(_window_starts(tokens, s), hash_smer),
            lambda smers: _select_closed_syncmers(smers, k - s),
        )
        fallback = F.filter(
            array(_make_anchor(lit(0), tokens)), lambda _: size(tokens) > 0
        )
        return _evaluate_once(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    spaced_text = regexp_replace(
        coalesce(text, lit("")), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    words = array_remove(split(spaced_text, r"\s"), "")
    return _evaluate_once(transform(words, lambda word: xxhash64(word)), build_anchors)


def fingerprint(anchors: Column) -> Column:
    """Encode the anchors in order as space-separated, eight-digit hexadecimal hash prefixes."""

    def to_hex(anchor: Column) -> Column:
        return lpad(
            F.hex(shiftrightunsigned(anchor["hash"], 64 - 4 * _DIGITS)), _DIGITS, "0"
        )

    return array_join(transform(anchors, to_hex), " ")


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, or 1 if both are empty."""
    anchors = split(left, " "), split(right, " ")
    return size(array_intersect(*anchors)) / size(array_union(*anchors))


def aligned_passages(left: Column, right: Column, k: int = KMER_TOKENS) -> Column:
    """Find shared passages from two texts' anchors, as (left_start, right_start, length) structs.

    A passage is a run of consecutive left anchors whose first occurrences in the right text all
    have the same relative offset. Positions and lengths are measured in tokens.
    """

    def find_passages(offsets: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            def is_boundary(i: Column) -> Column:
                return offsets[i].isNotNull() & ~offsets[i].eqNullSafe(
                    get(offsets, i + step)
                )

            return F.filter(_window_starts(offsets, 1), is_boundary)

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: make_passage(offsets, first, last),
        )

    def make_passage(offsets: Column, first: Column, last: Column) -> Column:
        start = left[first]["position"]
        return struct(
            start.alias("left_start"),
            (start + offsets[first]).alias("right_start"),
            (left[last]["position"] + k - start).alias("length"),
        )

    def compute_offsets(sorted_anchors: Column) -> Column:
        def compute_offset(anchor: Column) -> Column:
            match = _lower_bound_by_hash(sorted_anchors, anchor["hash"])
            return when(
                match["hash"] == anchor["hash"], match["position"] - anchor["position"]
            )

        return transform(left, compute_offset)

    def to_sort_key(anchor: Column) -> Column:
        return struct(
            anchor["hash"].alias("hash"), anchor["position"].alias("position")
        )

    return _evaluate_once(
        _evaluate_once(sort_array(transform(right, to_sort_key)), compute_offsets),
        find_passages,
    )


def _lower_bound_by_hash(sorted_anchors: Column, target_hash: Column) -> Column:
    """Return the first anchor whose hash is at least `target_hash`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        is_below = get(sorted_anchors, index + step - 1)["hash"] < target_hash
        return when(is_below, index + step).otherwise(index)

    steps = lit([1 << power for power in reversed(range(30))])
    return get(sorted_anchors, aggregate(steps, lit(0), advance))


def _select_closed_syncmers(smers: Column, last_offset: int) -> Column:
    def is_closed(start: Column) -> Column:
        inner = [smers[start + offset] for offset in range(1, last_offset)]
        min_inner = least(*inner) if len(inner) > 1 else inner[0]
        return least(smers[start], smers[start + last_offset]) <= min_inner

    def to_anchor(start: Column) -> Column:
        return _make_anchor(
            start, *(smers[start + offset] for offset in range(last_offset + 1))
        )

    return transform(
        F.filter(_window_starts(smers, last_offset + 1), is_closed), to_anchor
    )


def _make_anchor(position: Column, *content: Column) -> Column:
    return struct(position.alias("position"), xxhash64(*content).alias("hash"))


def _window_starts(items: Column, width: int) -> Column:
    """Return the start index of every sliding window of `width` items."""
    last = size(items) - width
    return when(last >= 0, sequence(lit(0), last)).otherwise(array().cast("array<int>"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Inlining the expression in a lambda would re-evaluate it for every array element.
    """
    return transform(array(value), lambda evaluated: func(evaluated))[0]
