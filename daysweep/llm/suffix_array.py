"""Depth-limited suffix arrays and the longest previous factors (LPF) derived from them.

Among all earlier suffixes, the one sharing the longest common prefix (LCP) with a given suffix is
its nearest predecessor or successor in suffix order (Crochemore and Ilie, 2008). Two
nearest-smaller-value searches therefore find the longest earlier match for every position.
"""

import numpy as np

WORD_BYTES = 8

# Minimum XOR of two big-endian words whose common prefix is exactly 7, 6, ... 0 bytes.
_BYTE_STEPS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def uint64_word_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view whose element i is the 64-bit word starting at byte i."""
    n_words = max(0, len(data) - WORD_BYTES + 1)
    return np.ndarray(n_words, f"{byte_order}u8", data, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. None may be shorter than that.

    Returns the sort order and each suffix's LCP length with its predecessor. Suffixes are compared
    one word at a time, and only ties advance to the next word.
    """
    words = uint64_word_view(data, ">")
    order = np.argsort(words[starts].astype(np.uint64))
    positions = starts[order]
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    tied = np.arange(len(starts))
    for offset in [*range(0, depth - WORD_BYTES, WORD_BYTES), depth - WORD_BYTES]:
        keys = words[positions[tied] + offset].astype(np.uint64)
        matches_previous = lcp[tied] == depth
        if len(unsorted := _find_unsorted_group_indices(keys, matches_previous)):
            source = unsorted[
                _argsort_within_groups(
                    np.cumsum(~matches_previous[unsorted]), keys[unsorted]
                )
            ]
            keys[unsorted] = keys[source]
            order[tied[unsorted]], positions[tied[unsorted]] = (
                order[tied[source]],
                positions[tied[source]],
            )

        mismatches = np.flatnonzero(matches_previous[1:] & (keys[1:] != keys[:-1])) + 1
        unmatched_bytes = np.searchsorted(
            _BYTE_STEPS, keys[mismatches] ^ keys[mismatches - 1], "right"
        )
        lcp[tied[mismatches]] = offset + WORD_BYTES - unmatched_bytes
        matches_previous[mismatches] = False
        tied = tied[matches_previous | np.roll(matches_previous, -1)]
    return order, lcp


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    ordinals: np.ndarray,
    depth: int,
    least: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix that has a smaller ordinal.

    Lengths are capped at `depth`, and those below `least` are reported as 0.
    """
    order, lcp = sort_suffixes(data, starts, depth)
    suffix_ordinals = ordinals[order]
    previous_lcp = _lcp_with_previous_smaller(suffix_ordinals, lcp, least)
    next_lcp = _lcp_with_previous_smaller(
        suffix_ordinals[::-1], np.roll(lcp[::-1], 1), least
    )
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(previous_lcp, next_lcp[::-1])
    return np.where(factors >= least, factors, 0)


def _find_unsorted_group_indices(
    keys: np.ndarray, matches_previous: np.ndarray
) -> np.ndarray:
    groups = np.cumsum(~matches_previous, dtype=np.int32)
    is_unsorted = np.zeros(len(keys) + 1, bool)
    is_unsorted[groups[1:][matches_previous[1:] & (keys[1:] < keys[:-1])]] = True
    return np.flatnonzero(is_unsorted[groups])


def _argsort_within_groups(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort like `np.lexsort((keys, groups))`, but with two much faster unstable sorts."""
    key_order = np.argsort(keys)
    return key_order[
        np.sort(groups[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    ]


def _lcp_with_previous_smaller(
    ordinals: np.ndarray, lcp: np.ndarray, least: int
) -> np.ndarray:
    """Return each suffix's LCP length with its nearest predecessor that has a smaller ordinal.

    Uses vectorized pointer jumping: a suffix whose target is not smaller follows the target's
    pointer, stopping early once the running LCP drops below `least`.
    """
    pointers = np.arange(-1, len(ordinals) - 1, dtype=np.int32)
    running_lcp = lcp.copy()
    active = np.flatnonzero(running_lcp >= least)
    while len(active := active[ordinals[pointers[active]] >= ordinals[active]]):
        skipped = pointers[active]
        running_lcp[active] = np.minimum(running_lcp[active], running_lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[running_lcp[active] >= least]
    return running_lcp
