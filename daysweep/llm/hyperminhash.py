"""Build shingle sets and HyperMinHash sketches (Yu and Weber, 2017) for batches of texts.

Each shingle is assigned to a bucket by its hash. A 16-bit register stores each bucket's minimum
hash like a small float: the number of leading zeros and the bits following the first set bit.
Densification (Shrivastava, 2017) fills each empty bucket with a flagged copy of another bucket's
register, so LSH banding also works for short texts.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daysweep.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)
from daysweep.llm.support.words import hash_strings, split_words

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 1 << BUCKET_BITS
REGISTER_TYPE = np.dtype("<u2")
DENSIFIED_FLAG = 1 << 15

_MAX_LEADING_ZEROS = 31
_VALUE_BITS = 52


class ShingleSets(NamedTuple):
    """Flattened shingle hash sets. Set i is `hashes[offsets[i]:offsets[i + 1]]`, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles after lowercasing ASCII letters.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    words = split_words(texts)
    hashes = hash_strings(pc.ascii_lower(words.distinct))[words.codes]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingles = hashes[starts]
    for step in range(1, width):
        next_hashes = hashes.take(starts + step, mode="clip")
        shingles = mix64(shingles) + np.where(starts + step < ends, next_hashes, 0)

    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Compute densified sketches, returning one row of registers per shingle set."""
    hashes = mix64(sets.hashes)
    flat_indices = lengths_to_run_ids(sets.sizes) * N_REGISTERS + (
        hashes >> 64 - BUCKET_BITS
    ).astype(np.int64)
    min_hashes = np.ones(len(sets.sizes) * N_REGISTERS)
    np.minimum.at(
        min_hashes,
        flat_indices,
        (hashes % (1 << _VALUE_BITS) + 0.5) / (1 << _VALUE_BITS),
    )

    fractions, exponents = np.frexp(min_hashes)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.minimum(-exponents, _MAX_LEADING_ZEROS) << MANTISSA_BITS | mantissas
    sparse_registers = np.where(min_hashes < 1, registers, DENSIFIED_FLAG).astype(
        REGISTER_TYPE
    )
    return _densify(sparse_registers.reshape(-1, N_REGISTERS), sets.sizes > 0)


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is <= `miss_rate`."""

    def false_negative_rate(width: int) -> float:
        return (1 - threshold**width) ** (N_REGISTERS // width)

    return max(
        (width for width in range(1, 33) if false_negative_rate(width) <= miss_rate),
        default=1,
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between `sketch` and each of `other_sketches`.

    Returns the estimates and the number of buckets used for each. Estimates are corrected for the
    expected number of collisions caused by truncating hashes to fit the registers.
    """
    is_occupied = sketch < DENSIFIED_FLAG
    n_matches = ((other_sketches == sketch) & is_occupied).sum(1)
    n_used = ((other_sketches < DENSIFIED_FLAG) | is_occupied).sum(1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_used, n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed, with a rate equal to the
    number of shingles per bucket. The product of the two densities is integrated over the hash
    values that map to the same register value.
    """
    rate = size / N_REGISTERS
    rates = other_sizes[:, None] / N_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, _MAX_LEADING_ZEROS + 2)
    tail_probs = np.exp(-(rate + rates) * lower_bounds)
    per_level = (
        rate
        * rates
        / (rate + rates)
        * (tail_probs - tail_probs**2)
        * lower_bounds
        / (1 << MANTISSA_BITS)
    )
    return N_REGISTERS * per_level.sum(1)


@cache
def _densification_probe_order() -> np.ndarray:
    """Return a matrix whose column b is the fixed pseudorandom probe sequence for bucket b."""
    sort_keys = mix64(np.arange(N_REGISTERS**2, dtype=np.uint64))
    return sort_keys.reshape(N_REGISTERS, N_REGISTERS).argsort(axis=0)


def _densify(sparse_registers: np.ndarray, has_shingles: np.ndarray) -> np.ndarray:
    densified = sparse_registers.copy()
    rows, buckets = np.nonzero(
        (sparse_registers == DENSIFIED_FLAG) & has_shingles[:, None]
    )
    for source_buckets in _densification_probe_order():
        if not len(rows):
            break
        candidates = sparse_registers[rows, source_buckets[buckets]]
        densified[rows, buckets] = candidates | DENSIFIED_FLAG
        still_empty = candidates == DENSIFIED_FLAG
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return densified
