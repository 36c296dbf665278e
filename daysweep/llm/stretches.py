"""Partition the sliding windows of a text so that identical windows share a partition.

A window's anchor is its minimizer, the smallest hash among its substrings (Roberts et al., 2004).
Adjacent windows usually share an anchor, so they can be shuffled together as one run of text.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from daysweep.llm.suffix_array import WORD_BYTES, uint64_word_view
from daysweep.llm.support.arrays import lengths_to_offsets, concat_ranges, mix64
from daysweep.llm.support.batches import to_binary_array

MAX_WINDOWS_PER_RUN = 255

_SCAN_BYTES = 1 << 15
_COPY_BATCH_SIZE = 1024


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a start offset, a window count and a key.

    The upper 32 bits of a key hold the partition id, so only the lower bits need to be shuffled.
    """

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    @classmethod
    def joined(cls, *runs: Self) -> Self:
        """Concatenate the given runs in order."""
        return cls(*map(np.concatenate, zip(np.zeros((3, 0), np.int64), *runs)))

    def take(self, indexer: np.ndarray) -> Self:
        """Select runs by boolean mask or index array."""
        return self._make(column[indexer] for column in self)

    def window_starts(self) -> np.ndarray:
        """Return the start offset of every window in every run."""
        return concat_ranges(self.starts, self.n_windows)

    def texts(self, data: np.ndarray, window_size: int) -> pa.Array:
        """Return the bytes covered by each run."""
        lengths = self.n_windows + window_size - 1
        batches = (
            slice(i, i + _COPY_BATCH_SIZE)
            for i in range(0, len(lengths), _COPY_BATCH_SIZE)
        )
        chunks = [
            data[concat_ranges(self.starts[batch], lengths[batch])] for batch in batches
        ]
        return to_binary_array(
            np.concatenate([data[:0], *chunks]), lengths_to_offsets(lengths)
        )


def group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int, n_parts: int
) -> WindowRuns:
    """Group consecutive windows into runs by anchor, skipping those that cross documents."""
    runs = []
    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], start_limits]).ravel()
    for chunk_start in range(0, len(data) - window_size + 1, _SCAN_BYTES):
        anchors = _minimizer_hashes(
            data[chunk_start : chunk_start + _SCAN_BYTES + window_size - 1], window_size
        )
        is_run_start = np.ones(len(anchors), bool)
        is_run_start[1:] = anchors[1:] != anchors[:-1]
        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(anchors)]
        )
        is_run_start[boundaries[low:high] - chunk_start] = True
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=len(anchors))
        if lengths.max() > MAX_WINDOWS_PER_RUN:
            starts = np.flatnonzero(
                concat_ranges(0, lengths) % MAX_WINDOWS_PER_RUN == 0
            )
            lengths = np.diff(starts, append=len(anchors))
        is_within_doc = (
            low + np.searchsorted(boundaries[low:high], chunk_start + starts, "right")
        ) % 2 == 1
        keys = _make_partition_keys(anchors[starts], n_parts)
        runs.append(WindowRuns(chunk_start + starts, lengths, keys).take(is_within_doc))
    return WindowRuns.joined(*runs)


def split_into_single_windows(
    runs: WindowRuns, data: np.ndarray, window_size: int, n_parts: int
) -> WindowRuns:
    """Split runs into single-window runs, each keyed by a hash of the full window."""
    starts = runs.window_starts()
    words = uint64_word_view(data, "<")
    hashes = words[starts + window_size - WORD_BYTES]
    for offset in range(0, window_size - WORD_BYTES, WORD_BYTES):
        hashes = mix64(hashes) + words[starts + offset]
    return WindowRuns(
        starts, np.ones_like(starts), _make_partition_keys(hashes, n_parts)
    )


def _minimizer_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is about half the window size."""
    n_words = max(1, window_size // (2 * WORD_BYTES))
    words = mix64(uint64_word_view(data, "<").copy())
    hashes = words
    for i in range(1, n_words):
        hashes = hashes[:-WORD_BYTES] * np.uint64(2 * i + 1) + words[i * WORD_BYTES :]
    n_covered = 1
    n_kgrams = window_size - n_words * WORD_BYTES + 1
    while step := min(n_covered, n_kgrams - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _make_partition_keys(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    mixed = mix64(hashes)
    partition_ids = (mixed >> 32) * np.uint64(n_parts) >> 32
    return (partition_ids << 32 | mixed & 0xFFFFFFFF).view(np.int64)
