"""NumPy helpers for ragged arrays, hashing and union-find."""

import numpy as np

# The constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values bijectively, so that every input bit affects every output bit."""
    mixed = values + _INCREMENT
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. Empty segments sum to 0, and unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    bounds = [*run_start_indices(values).tolist(), len(values)]
    return list(map(slice, bounds, bounds[1:]))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. `roots` maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
