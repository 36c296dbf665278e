"""Near-duplicate criteria and detection of similar document pairs within a single task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from daysweep.llm import hyperminhash
from daysweep.llm.hyperminhash import N_REGISTERS, build_shingle_sets
from daysweep.llm.support.arguments import check_at_least, check_fraction
from daysweep.llm.support.arrays import lengths_to_offsets, concat_ranges, segment_sums
from daysweep.llm.support.batches import Columns, to_binary_array
from daysweep.llm.support.components import to_star_edges

# Skip verification if the estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their word shingles is at least `threshold`.

    `miss_rate` is the false negative rate of LSH banding for a pair exactly at the threshold. It
    drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        check_at_least(1, shingle_words=self.shingle_words)
        check_fraction(threshold=self.threshold, miss_rate=self.miss_rate)

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_width(self) -> int:
        """The number of registers per LSH band."""
        return hyperminhash.registers_per_band(self.threshold, self.miss_rate)


def find_spanning_edges(similarity: Similarity, tile: pa.Table) -> Columns:
    """Return star edges connecting the roots of all matching candidates in `tile` (text, root).

    Documents with the most band collisions are processed first. Already connected pairs are skipped.
    """
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = shingle_sets.sizes
    sketches = hyperminhash.compute_sketches(shingle_sets)
    bands = _encode_bands(sketches, similarity.band_width)
    verify = _SimilarityVerifier(shingle_sets, similarity.ratio)
    root_ids, components = np.unique(tile["root"].to_numpy(), return_inverse=True)
    initial_components = components.copy()
    threshold = similarity.threshold

    is_pending = sizes > 0
    collision_counts = sum(np.bincount(band)[band] for band in bands)
    for doc in np.argsort(-collision_counts, kind="stable"):
        if not is_pending[doc] or collision_counts[doc] == len(bands):
            continue
        is_pending[doc] = False
        candidates = np.flatnonzero(is_pending & (components != components[doc]))
        candidates = candidates[(bands[:, candidates] == bands[:, doc, None]).any(0)]
        if not len(candidates):
            continue
        estimates, n_used = hyperminhash.estimate_jaccard(
            sketches[doc], sizes[doc], sketches[candidates], sizes[candidates]
        )
        margins = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used)
            + 1 / n_used
        )
        matches = verify(doc, candidates[estimates + margins >= threshold])
        components[np.isin(components, components[matches])] = components[doc]
    return to_star_edges(root_ids[initial_components], root_ids[components])


def _encode_bands(sketches: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode LSH bands, one row per band. Documents with equal registers share a code."""
    n_bands = N_REGISTERS // width
    by_band = (
        sketches[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .swapaxes(0, 1)
        .ravel()
    )
    bands = to_binary_array(by_band, np.arange(0, len(by_band) + 1, width))
    return bands.dictionary_encode().indices.to_numpy().reshape(n_bands, -1)


class _SimilarityVerifier:
    """Checks the exact Jaccard similarity of one document against many candidates."""

    def __init__(
        self, shingle_sets: hyperminhash.ShingleSets, threshold: Fraction
    ) -> None:
        encoded = pa.array(shingle_sets.hashes).dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._marks = np.full(len(encoded.dictionary), -1, np.int32)
        self._offsets = shingle_sets.offsets
        self._sizes = shingle_sets.sizes
        self._threshold = threshold

    def __call__(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to `doc` meets the threshold."""
        size = self._sizes[doc]
        sizes = self._sizes[candidates]
        candidates = candidates[
            self._suffices(np.minimum(size, sizes), np.maximum(size, sizes))
        ]
        sizes = self._sizes[candidates]
        self._marks[self._shingles[self._offsets[doc] : self._offsets[doc + 1]]] = doc
        is_shared = (
            self._marks[self._shingles[concat_ranges(self._offsets[candidates], sizes)]]
            == doc
        )
        n_intersection = segment_sums(is_shared, lengths_to_offsets(sizes))
        return candidates[self._suffices(n_intersection, size + sizes - n_intersection)]

    def _suffices(self, n_intersection: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        return (
            n_intersection * self._threshold.denominator
            >= n_union * self._threshold.numerator
        )
