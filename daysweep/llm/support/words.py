"""Text tokenization helpers. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

from daysweep.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from daysweep.llm.support.batches import flatten_to_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. `codes[offsets[i]:offsets[i + 1]]` indexes `distinct` for text i."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, keeping the column name."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize and dictionary-encode non-null texts, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = segment_sums(
        is_word, lengths_to_offsets(token_lists.value_lengths().to_numpy())
    )
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = flatten_to_bytes(strings)
    positions = concat_ranges(0, np.diff(offsets)).astype(np.uint64)
    return mix64(segment_sums(mix64(positions << 8 | data), offsets))
