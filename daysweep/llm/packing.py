"""Pack documents into training sequences with bounded-space online best-fit bin packing.

A packer has a fixed number of open bins. It places each piece in the best-fitting bin, and closes
the fullest when it needs to open another (Csirik and Johnson, 2001). Packer state is bounded
regardless of input size and is never shared, so each shard of the corpus is packed independently.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from daysweep.llm.support.arguments import check_at_least
from daysweep.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from daysweep.llm.support.batches import (
    Columns,
    to_binary_array,
    repartition_round_robin,
    map_batches,
    map_batch_iterator,
)
from daysweep.llm.support.scratch import materialize
from daysweep.llm.support.words import sanitize_text
from daysweep.llm.tokens import ENCODING_BATCH_BYTES, get_encoder, tokenizer_path

CONTEXT_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCES_PER_SHARD = 1 << 32


class OpenBins:
    """The open bins of one packer. Bit f of `_spaces` is set while some bin has f tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._spaces = 0
        self._with_space: dict[int, list[int]] = {}
        self._n_open = 0
        self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a piece to a bin, returning the bin id and the offset within it."""
        if fit_mask := self._spaces >> length:
            free = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free)
        else:
            free, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if free > length:
            if self._n_open == self._limit:
                self._take(_lowest_set_bit(self._spaces))
            self._with_space.setdefault(free - length, []).append(bin_id)
            self._spaces |= 1 << free - length
            self._n_open += 1
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bins = self._with_space[free]
        if len(bins) == 1:
            self._spaces ^= 1 << free
        self._n_open -= 1
        return bins.pop()


def token_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    capacity: int = CONTEXT_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id`, and split those longer than `capacity`.

    Returns one row per piece: doc_id, piece (zero-based), start, length, and token `ids` as
    little-endian uint32. Every piece but a document's last is full. A null or empty text yields
    only `end_id`. Null and duplicate ids are preserved. Other columns are ignored. Empty input
    returns an empty result. `tokenizer` is a file path that every executor must be able to read.
    """
    check_at_least(1, capacity=capacity)
    check_at_least(0, end_id=end_id)
    tokenize = partial(
        _tokenize_and_split, tokenizer or tokenizer_path(), capacity, end_id
    )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    return map_batches(texts, tokenize, _PIECE_SCHEMA, ENCODING_BATCH_BYTES)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = CONTEXT_LENGTH,
    open_bins: int = 1024,
    wave_pieces: int = 2048,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Raises an error unless every `length` is between 1 and `capacity`. Existing `sequence_id` and
    `offset` columns are replaced; all others are preserved. Duplicate rows are packed separately.

    Pieces are randomly assigned to shards of about `shard_pieces` to avoid skew from any source or
    document. Each shard is processed in waves of about `wave_pieces`, sorted by descending length
    so that short pieces fill the gaps left by long ones. With `wave_pieces=1`, the order is random.
    A task packs its shards sequentially, so the task count need not grow with the shard count.
    """
    check_at_least(
        1, open_bins=open_bins, wave_pieces=wave_pieces, shard_pieces=shard_pieces
    )
    pieces = pieces.drop("sequence_id", "offset")
    # The shuffle key distinguishes duplicate rows; materializing keeps it stable on task retries.
    shuffle_key = xxhash64(monotonically_increasing_id())
    keyed = materialize(
        pieces.select(struct("*").alias("row"), shuffle_key.alias("lot"))
    )
    length = coalesce(col("row.length").cast("long"), lit(0))
    n_pieces, min_length, max_length = keyed.agg(
        count("*"), F.min(length), F.max(length)
    ).first()
    if n_pieces:
        check_at_least(1, length=min_length)
        check_at_least(max_length, capacity=capacity)

    n_shards = max(1, -(-n_pieces // shard_pieces))
    n_waves = max(1, -(-n_pieces // (n_shards * wave_pieces)))
    shard = pmod("lot", lit(n_shards)).cast("int")
    wave = pmod(xxhash64("lot"), n_waves)
    sharded = repartition_round_robin(
        keyed.withColumns({"shard": shard, "length": length}), "shard", n_shards
    )
    sorted_pieces = sharded.sortWithinPartitions("shard", wave, desc("length"), "lot")
    schema = f"{keyed.select('row').schema.toDDL()}, sequence_id long, offset long"
    packed = map_batch_iterator(
        sorted_pieces, partial(_pack_pieces, capacity, open_bins), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` into one row per sequence, with length, ids and pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split(
    tokenizer: str, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Columns:
    ids, offsets = get_encoder(tokenizer).encode(docs["text"])
    ids_with_eos = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = lengths_to_run_ids(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    starts = piece_indices * capacity
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - starts)
    token_bytes = to_binary_array(ids_with_eos, lengths_to_offsets(lengths))
    return docs["doc_id"].take(doc_indices), piece_indices, starts, lengths, token_bytes


def _pack_pieces(
    capacity: int, open_bins: int, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_shard, bins = None, None
    for batch in portions:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                bins = OpenBins(capacity, open_bins)
            bin_id, offset = bins.place(length)
            sequence_ids.append(shard * _SEQUENCES_PER_SHARD + bin_id)
            offsets.append(offset)
        yield batch["row"], sequence_ids, offsets


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
