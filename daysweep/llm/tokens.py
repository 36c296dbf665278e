"""Encode texts inside a Spark task using a tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from daysweep.errors import InvalidArgument
from daysweep.llm.support.arrays import lengths_to_offsets, concat_ranges
from daysweep.llm.support.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Use large batches to amortize the fixed per-call cost of word cache lookups.
ENCODING_BATCH_BYTES = 6 << 20

_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_IDS = 1 << 23
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 64
# Words never contain whitespace, so this token safely delimits words that are encoded together.
_SEPARATOR = "\t\v\t"
_PROBE_TEXT = " It's  2 o'clock,\tNew York!\n\nÉté\r\n(x) .\v-\fend "


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidArgument(
            "give a tokenizer's path, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(folder, name)


@lru_cache(maxsize=2)
def get_encoder(path: str) -> "Encoder":
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(path)


class Encoder:
    """Produces the ids of `Tokenizer.encode` without added special tokens, padding or truncation.

    If the tokenizer splits on whitespace and discards it, texts can be encoded word by word.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.works_by_word = self._drops_white_space()
        if self.works_by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.works_by_word:
            return self._encode_each(texts.to_pylist())
        cache_indices, word_offsets = self._look_up(texts)
        lengths = np.diff(self._offsets)[cache_indices]
        return (
            self._ids[concat_ranges(self._offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self.works_by_word:
            return np.diff(self.encode(texts)[1])
        cache_indices, word_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(np.diff(self._offsets)[cache_indices])[word_offsets]
        )

    def _drops_white_space(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or [
            part for part, _ in pre_tokenizer.pre_tokenize_str("a b")
        ] != ["a", "b"]:
            return False
        return np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new words, then return each word's cache index and the per-text offsets."""
        self._forget_rare_words()
        words = split_words(texts)
        n_cached = len(self._words)
        all_words = pa.concat_arrays(
            [self._words, words.distinct.cast(pa.large_string())]
        )
        merged = all_words.dictionary_encode()
        self._learn(merged.dictionary[n_cached:].to_pylist())
        self._words = merged.dictionary
        return merged.indices.to_numpy()[n_cached:][words.codes], words.offsets

    def _forget_rare_words(self) -> None:
        """Evict the newest words from an oversized cache, since frequent words appear early."""
        while len(self._words) > _REMEMBERED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._words = self._words[: len(self._words) * 3 // 4]
            self._offsets = self._offsets[: len(self._words) + 1]
            self._ids = self._ids[: self._offsets[-1]]

    def _learn(self, words: list[str]) -> None:
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = [
            _SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        ]
        ids, _ = self._encode_each(chunks)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = (
            len(self._ids) + np.flatnonzero(is_separator) - np.arange(len(words))
        )
        self._offsets = np.concatenate([self._offsets, end_offsets])
        self._ids = np.concatenate([self._ids, ids[~is_separator]])

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.zeros(0, ID_TYPE)], []
        for start in range(0, len(texts), _CALLS_PER_BATCH):
            batch = texts[start : start + _CALLS_PER_BATCH]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)
