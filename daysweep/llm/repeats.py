"""Remove substrings duplicated from earlier documents, using longest-previous-factor (LPF) arrays.

A window is a substring of the minimum repeat length. It is removed if its longest previous factor
covers the whole window. The underlying suffix array is partitioned by each window's anchor
(minimizer), so identical windows always land in the same partition.

Documents are grouped into blocks. Each block sends two rounds of requests to the partitions and
receives a one-byte response per item:

1. Anchor frequency. The windows of an anchor that occurs only once cannot repeat, so most text is
   never shuffled out of its block.
2. Windows that occur in an earlier document. A block deduplicates its runs of windows and sends
   only the first occurrence. Windows of a hot anchor are spread over all partitions to avoid skew.

All items from one block to one partition are packed into a single row. Hashes are used only for
partitioning; duplicates are detected by comparing bytes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64

from daysweep.llm.stretches import (
    WindowRuns,
    group_windows_by_anchor,
    split_into_single_windows,
)
from daysweep.llm.suffix_array import WORD_BYTES, longest_previous_factors
from daysweep.llm.support.arguments import check_at_least
from daysweep.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_indices,
    run_slices,
    segment_sums,
)
from daysweep.llm.support.batches import (
    Columns,
    to_binary_array,
    repartition_round_robin,
    min_task_count,
    flatten_to_bytes,
    map_cogroups,
    map_groups,
)

_UNIQUE, _SHARED, _FREQUENT = range(3)
_MAX_ID = np.iinfo(np.int64).max
_MAX_COUNT = np.iinfo(np.uint8).max
_WINDOWS_PER_SORT = 1 << 17

_ANCHOR_SCHEMA = "part int, block long, anchors binary, counts binary"
_WINDOW_RUN_SCHEMA = (
    "part int, block long, text binary, n_windows binary, ids binary, lots binary"
)
_RESPONSE_SCHEMA = "block long, part int, answers binary"
_REMOVAL_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class _Layout:
    window: int
    n_parts: int
    frequent_count: int


class _LocalDuplicates(NamedTuple):
    """Window runs deduplicated within a block, and the start offsets of their first occurrences."""

    stretches: WindowRuns
    firsts: np.ndarray


def find_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 6 << 20,
    part_bytes: int = 16 << 20,
    frequent_count: int = 1 << 14,
) -> DataFrame:
    """Return doc_id, n_bytes, spans, kept and `others` for each row of `docs` (doc_id, text).

    A byte of the UTF-8 text is removed if it falls within a `min_bytes` substring that also occurs
    in a document with a smaller id. `spans` holds the maximal removed ranges (zero-based, end
    exclusive) and `kept` holds the remaining bytes. With `whole_characters`, spans shrink so that
    the result is valid UTF-8.

    Texts are never truncated, and null is treated as empty. Repeats within a document or between
    rows with the same id are retained. Null ids sort last. `others` nests all input columns except
    the text in a struct to avoid name collisions. Empty input produces empty output.

    Each task holds about `block_bytes` of documents, or the candidate windows from `part_bytes` of
    text. Anchors that occur more than `frequent_count` times are spread over all partitions.
    """
    check_at_least(WORD_BYTES, min_bytes=min_bytes)
    check_at_least(
        1, block_bytes=block_bytes, part_bytes=part_bytes, frequent_count=frequent_count
    )
    input_df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string").cast("binary"),
        struct("*").dropFields("text").alias("others"),
    )
    row_bytes = coalesce(length("text"), lit(0)) + min_bytes
    total_bytes = input_df.agg(F.sum(row_bytes)).first()[0] or 0
    min_tasks = min_task_count(docs.sparkSession)
    n_blocks, n_parts = (
        max(min_tasks, -(-total_bytes // size)) for size in (block_bytes, part_bytes)
    )
    layout = _Layout(min_bytes, n_parts, frequent_count)

    # All three passes over the blocks reuse the same shuffle.
    blocks_df = input_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    )
    anchors_df = map_groups(
        blocks_df, ["block"], partial(_build_anchor_requests, layout), _ANCHOR_SCHEMA
    )
    kinds_df = map_groups(
        anchors_df, ["part"], partial(_classify_anchors, layout), _RESPONSE_SCHEMA
    )
    runs_df = map_cogroups(
        blocks_df,
        kinds_df,
        "block",
        partial(_build_window_requests, layout),
        _WINDOW_RUN_SCHEMA,
    )
    partitioned_df = repartition_round_robin(runs_df, "part", n_parts)
    repeats_df = map_groups(
        partitioned_df,
        ["part"],
        partial(_find_repeated_windows, layout),
        _RESPONSE_SCHEMA,
    )
    responses_df = kinds_df.withColumn("is_verdict", lit(False)).union(
        repeats_df.withColumn("is_verdict", lit(True))
    )
    schema = (
        f"doc_id long, {_REMOVAL_SCHEMA}, {input_df.select('others').schema.toDDL()}"
    )
    return map_cogroups(
        blocks_df,
        responses_df,
        "block",
        partial(_remove_repeated_spans, layout, whole_characters),
        schema,
    )


def remove_repeats(docs: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans from `text` at character boundaries, leaving other columns unchanged.

    Documents whose text is removed entirely are dropped. Null or empty inputs are kept as empty.
    """
    repeats_df = find_repeats(docs, min_bytes=min_bytes, whole_characters=True)
    retained_df = repeats_df.filter((length("kept") > 0) | (col("n_bytes") == 0))
    text = col("kept").cast("string")
    return retained_df.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


class _Block:
    """The concatenated texts of a block, sorted so that every pass sees the same order."""

    def __init__(self, docs: pa.Table, layout: _Layout) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.data, self.offsets = flatten_to_bytes(self.docs["text"])
        self._ids = self.docs["doc_id"].fill_null(_MAX_ID).to_numpy()
        self._layout = layout
        self._stretches = group_windows_by_anchor(
            self.data, self.offsets, layout.window, layout.n_parts
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct anchor keys and the number of window runs for each."""
        return np.unique(self._stretches.keys, return_counts=True)

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self._ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def questions(self, kinds: np.ndarray) -> tuple[WindowRuns, list[_LocalDuplicates]]:
        """Return the runs to send, sorted by key, and the local duplicates in resolution order."""
        run_kinds = kinds[np.unique(self._stretches.keys, return_inverse=True)[1]]
        candidates = self._stretches.take(run_kinds != _UNIQUE)
        run_kinds = run_kinds[run_kinds != _UNIQUE]
        is_first, run_duplicates = self._first_copies(candidates)

        frequent_runs = candidates.take(is_first & (run_kinds == _FREQUENT))
        windows = split_into_single_windows(
            frequent_runs, self.data, self._layout.window, self._layout.n_parts
        )
        is_first_window, window_duplicates = self._first_copies(windows)

        shared_runs = candidates.take(is_first & (run_kinds == _SHARED))
        requests = WindowRuns.joined(shared_runs, windows.take(is_first_window))
        return requests.take(np.argsort(requests.keys, kind="stable")), [
            window_duplicates,
            run_duplicates,
        ]

    def _first_copies(self, runs: WindowRuns) -> tuple[np.ndarray, _LocalDuplicates]:
        codes = (
            runs.texts(self.data, self._layout.window)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        return is_first, _LocalDuplicates(
            runs.take(~is_first), runs.starts[is_first][codes[~is_first]]
        )


def _route_by_key(block: _Block, keys: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Return the partition and block of each request row, and the offsets delimiting its items."""
    starts = run_start_indices(keys >> 32)
    return (keys[starts] >> 32, np.full(len(starts), block.number)), np.append(
        starts, len(keys)
    )


def _flatten_responses(answers: pa.Table) -> np.ndarray:
    return flatten_to_bytes(answers.sort_by("part")["answers"])[0]


def _build_anchor_requests(layout: _Layout, docs: pa.Table) -> Columns:
    block = _Block(docs, layout)
    keys, counts = block.anchors()
    routing_columns, offsets = _route_by_key(block, keys)
    payload = keys.astype(np.uint32), np.minimum(counts, _MAX_COUNT).astype(np.uint8)
    return *routing_columns, *(to_binary_array(column, offsets) for column in payload)


def _classify_anchors(layout: _Layout, questions: pa.Table) -> Columns:
    counts, offsets = flatten_to_bytes(questions["counts"])
    anchors = flatten_to_bytes(questions["anchors"])[0].view(np.uint32)
    codes = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(codes, np.where(counts < _MAX_COUNT, counts, np.inf))
    kinds = np.select(
        [totals > layout.frequent_count, totals > 1], [_FREQUENT, _SHARED], _UNIQUE
    )
    responses = to_binary_array(kinds.astype(np.uint8)[codes], offsets)
    return questions["block"], questions["part"], responses


def _build_window_requests(layout: _Layout, docs: pa.Table, kinds: pa.Table) -> Columns:
    block = _Block(docs, layout)
    requests, _ = block.questions(_flatten_responses(kinds))
    routing_columns, offsets = _route_by_key(block, requests.keys)
    text, text_offsets = flatten_to_bytes(requests.texts(block.data, layout.window))
    compress = zstandard.ZstdCompressor().compress
    compressed_texts = [
        compress(text[start:end])
        for start, end in pairwise(text_offsets[offsets].tolist())
    ]
    payload = (
        requests.n_windows.astype(np.uint8),
        block.ids_at(requests.starts),
        requests.keys.astype(np.uint8),
    )
    return (
        *routing_columns,
        compressed_texts,
        *(to_binary_array(column, offsets) for column in payload),
    )


def _find_repeated_windows(layout: _Layout, questions: pa.Table) -> Columns:
    """Flag the windows that also occur in an earlier document.

    Identical windows share a hash bucket (`lots`), so only a few buckets are sorted at a time.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    text = np.frombuffer(
        b"".join(map(decompress, questions["text"].to_pylist())), np.uint8
    )
    doc_ids = flatten_to_bytes(questions["ids"])[0].view(np.int64)
    counts, offsets = flatten_to_bytes(questions["n_windows"])
    n_windows = counts.astype(np.int64)
    text_offsets = lengths_to_offsets(n_windows + layout.window - 1)
    response_offsets = lengths_to_offsets(n_windows)

    is_repeat = np.zeros(response_offsets[-1], np.uint8)
    batch_ids = flatten_to_bytes(questions["lots"])[0] % np.int64(
        1 + len(is_repeat) // _WINDOWS_PER_SORT
    )
    order = np.argsort(batch_ids.astype(np.uint8), kind="stable")
    for batch in (order[run] for run in run_slices(batch_ids[order])):
        starts = concat_ranges(text_offsets[batch], n_windows[batch])
        window_doc_ids = doc_ids[batch].repeat(n_windows[batch])
        factors = longest_previous_factors(
            text, starts, window_doc_ids, layout.window, least=layout.window
        )
        is_repeat[concat_ranges(response_offsets[batch], n_windows[batch])] = (
            factors == layout.window
        )
    return (
        questions["block"],
        questions["part"],
        to_binary_array(is_repeat, response_offsets[offsets]),
    )


def _remove_repeated_spans(
    layout: _Layout, whole_characters: bool, docs: pa.Table, answers: pa.Table
) -> Columns:
    block = _Block(docs, layout)
    is_window_response = answers["is_verdict"].to_numpy()
    requests, local_duplicates = block.questions(
        _flatten_responses(answers.filter(~is_window_response))
    )
    is_repeat = np.zeros(len(block.data), bool)
    is_repeat[requests.window_starts()] = _flatten_responses(
        answers.filter(is_window_response)
    )
    for duplicates, first_starts in local_duplicates:
        is_later = block.ids_at(duplicates.starts) > block.ids_at(first_starts)
        later_runs = duplicates.take(is_later)
        same_id_runs = duplicates.take(~is_later)
        is_repeat |= _coverage_mask(
            later_runs.starts, later_runs.starts + later_runs.n_windows, len(is_repeat)
        )
        is_repeat[same_id_runs.window_starts()] = is_repeat[
            concat_ranges(first_starts[~is_later], same_id_runs.n_windows)
        ]

    starts, ends, doc_indices = _merge_windows_into_spans(
        is_repeat, block.offsets, layout.window
    )
    if whole_characters:
        starts, ends = _align_to_utf8_boundaries(block.data, starts, ends)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
    relative_bounds = [bound - block.offsets[doc_indices] for bound in (starts, ends)]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    n_bytes = np.diff(block.offsets)
    retained_bytes = block.data[~_coverage_mask(starts, ends, len(block.data))]
    return (
        block.docs["doc_id"],
        n_bytes,
        pa.ListArray.from_arrays(span_offsets, spans),
        to_binary_array(
            retained_bytes,
            lengths_to_offsets(n_bytes - segment_sums(ends - starts, span_offsets)),
        ),
        block.docs["others"],
    )


def _merge_windows_into_spans(
    is_repeat: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Merge repeated windows into maximal byte spans; return starts, ends and document indices."""
    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + window_size - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        doc_indices[is_span_start],
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Shrink each span at both ends, skipping up to three UTF-8 continuation bytes."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, ends


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the ranges, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
