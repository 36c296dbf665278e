"""Identify languages with a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language has several centroids, fitted with spherical k-means, to cover its different registers
and scripts. A text is rejected as an outlier if it is farther from its nearest centroid than nearly
all the training texts in that cluster.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, when, xxhash64

from daysweep.errors import InvalidArgument
from daysweep.llm.support.arguments import check_at_least, check_fraction
from daysweep.llm.support.arrays import lengths_to_offsets, run_start_indices
from daysweep.llm.support.batches import (
    Columns,
    map_groups,
    map_batches,
    map_batch_iterator,
)
from daysweep.llm.support.words import sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
# Limits the model size; each centroid takes 128 KiB.
MAX_CENTROIDS = 2048

_BATCH_BYTES = 1 << 20
_KMEANS_STEPS = 8
# Clusters below this fraction of a language's sample are dropped as noise or mislabelled data.
_MIN_CLUSTER_SHARE = 0.05
_CENTROID_SCHEMA = "lang string, floor double, centroid array<float>"
_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]
"""The feature indices and values of one text."""


@dataclass(frozen=True)
class LanguageModel:
    """Column i of `centroids` has label `languages[i]` and minimum cosine similarity `floors[i]`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    rejected_share: float = 0.01,
) -> LanguageModel:
    """Fit a model on `docs` (text, lang). Rows with no label or no letters contribute no features.

    Document frequencies are computed over all labelled rows. Each language is clustered on a
    deduplicated random sample of about `sample_per_language` texts. A centroid's rejection
    threshold is the `rejected_share` quantile of its members' cosine similarities.
    Other columns are ignored. A model fitted on empty input labels every text as undetermined.
    """
    check_at_least(
        1, centroids_per_language=centroids_per_language, sample=sample_per_language
    )
    check_fraction(rejected_share=rejected_share)
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text")
    )
    counts = dict(labelled.groupBy("lang").count().limit(MAX_CENTROIDS + 1).collect())
    if len(counts) * centroids_per_language > MAX_CENTROIDS:
        raise InvalidArgument(
            f"these languages would need more than {MAX_CENTROIDS} centroids"
        )
    idf = _inverse_document_frequencies(labelled.select("text"), sum(counts.values()))

    count_by_lang = map_from_arrays(
        lit(list(counts)).cast("array<string>"),
        lit(list(counts.values())).cast("array<long>"),
    )
    is_sampled = (
        pmod(xxhash64("text"), count_by_lang[col("lang")]) < sample_per_language
    )
    vectors = map_batches(
        labelled.filter(is_sampled).distinct().withColumn("lot", xxhash64("text")),
        partial(_vectorize_sample, idf),
        "lang string, lot long, features array<int>, values array<float>",
        _BATCH_BYTES,
    )
    fit_kmeans = partial(_fit_spherical_kmeans, centroids_per_language, rejected_share)
    centroid_rows = map_groups(vectors, ["lang"], fit_kmeans, _CENTROID_SCHEMA)
    table = centroid_rows.toArrow().sort_by(
        [("lang", "ascending"), ("floor", "ascending")]
    )
    centroids = (
        table["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        table["lang"].to_pylist(),
        table["floor"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, nearest, cosine, rejected and language for each row of `docs` (doc_id, text).

    `nearest` is the language of the nearest centroid, with ties broken by name. `language` equals
    `nearest`, or "und" if the text is `rejected`. Null texts and texts with no letters are rejected
    with nearest "und" and cosine 0. Texts are never truncated, and no shuffle is needed. Null and
    duplicate ids are preserved. Other columns are ignored. Empty input returns an empty result.
    """
    classify = partial(_classify, docs.sparkSession.sparkContext.broadcast(model))
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    schema = "doc_id long, nearest string, cosine double, rejected boolean"
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return map_batches(texts, classify, schema, _BATCH_BYTES).withColumn(
        "language", language
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build case-folding and is-letter lookup tables, indexed by code point.

    Letters and marks fold to lowercase; all other characters fold to a space.
    """
    codes = "".join(
        [unicodedata.category(chr(cp))[0] for cp in range(sys.maxunicode + 1)]
    )
    categories = np.frombuffer(codes.encode(), "S1")
    is_letter = categories == b"L"
    word_chars = np.flatnonzero(is_letter | (categories == b"M"))
    fold_table = np.full(len(categories), _SPACE, np.uint32)
    fold_table[word_chars] = [ord(chr(cp).lower()[0]) for cp in word_chars.tolist()]
    return fold_table, is_letter


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, returning feature indices, counts and offsets in CSR layout.

    An n-gram spans at most one word and its surrounding spaces. Texts with no letters have none.
    """
    strings = texts.to_pylist()
    lengths = [len(text) + 1 for text in strings]
    codepoints = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
    fold_table, is_letter = _build_char_tables()
    chars = fold_table[codepoints]
    has_letter = np.logical_or.reduceat(
        is_letter[codepoints[1:]], lengths_to_offsets(lengths)[:-1]
    )
    key_type = np.min_scalar_type((len(strings) + 1) << FEATURE_BITS)
    base_keys = np.arange(len(strings) + 1, dtype=key_type) << FEATURE_BITS
    # An n-gram belongs to the text in which it ends; each text includes its trailing space.
    key_prefixes = np.repeat(base_keys[:-1], lengths)

    in_word = chars != _SPACE
    hashes = chars * _HASH_FACTOR
    keys = [(key_prefixes | hashes[1:] >> 32 - FEATURE_BITS)[in_word[1:]]]
    is_ngram = in_word[:-1] | in_word[1:]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[shift:]) * _HASH_FACTOR
        keys.append((key_prefixes[shift - 1 :] | hashes >> 32 - FEATURE_BITS)[is_ngram])
        is_ngram = is_ngram[:-1] & in_word[shift:-1]
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_start_indices(sorted_keys)
    distinct = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys))
    is_valid = has_letter[distinct >> FEATURE_BITS]
    distinct = distinct[is_valid]
    counts = counts[is_valid]
    return (
        (distinct % N_FEATURES).astype(np.int32),
        counts,
        np.searchsorted(distinct, base_keys),
    )


def _iter_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    features, counts, offsets = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    for start, end in pairwise(offsets.tolist()):
        doc_values = values[start:end]
        yield features[start:end], doc_values / (np.sqrt(doc_values @ doc_values) or 1)


def _inverse_document_frequencies(texts: DataFrame, n_docs: int) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            totals += np.bincount(count_ngrams(batch["text"])[0], minlength=N_FEATURES)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batch_iterator(
        texts, count_docs, "feature int, n_docs long", _BATCH_BYTES
    )
    counts = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[counts["feature"].to_numpy()] = counts["n_docs"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _vectorize_sample(idf: np.ndarray, docs: pa.RecordBatch) -> Columns:
    features, values = zip(*_iter_tfidf_vectors(docs["text"], idf))
    return docs["lang"], docs["lot"], list(features), list(values)


def _fit_spherical_kmeans(
    n_centroids: int, rejected_share: float, sample: pa.Table
) -> Columns:
    """Fit spherical k-means for one language, seeded with its first texts in hash (`lot`) order."""
    sample = sample.sort_by("lot")
    pairs = zip(sample["features"].to_numpy(), sample["values"].to_numpy())
    vectors = [vector for vector in pairs if len(vector[0])]
    if not vectors:
        return [], [], []
    seeds = vectors[:n_centroids]
    centroids = _compute_centroids(seeds, np.arange(len(seeds)))
    for _ in range(_KMEANS_STEPS):
        cosines = _cosine_similarities(vectors, centroids)
        cluster_sizes = np.bincount(cosines.argmax(1), minlength=cosines.shape[1])
        is_large = cluster_sizes >= min(
            _MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max()
        )
        cluster_ids = cosines[:, is_large].argmax(1)
        centroids = _compute_centroids(vectors, cluster_ids)
    cosines = _cosine_similarities(vectors, centroids)
    thresholds = [
        np.quantile(column[cluster_ids == cluster_id], rejected_share)
        for cluster_id, column in enumerate(cosines.T)
    ]
    return [sample["lang"][0].as_py()] * len(thresholds), thresholds, list(centroids.T)


def _compute_centroids(
    vectors: list[SparseVector], cluster_ids: np.ndarray
) -> np.ndarray:
    sums = np.zeros((N_FEATURES, cluster_ids.max() + 1), np.float32)
    for (features, values), cluster_id in zip(vectors, cluster_ids):
        sums[features, cluster_id] += values
    return sums / np.linalg.norm(sums, axis=0)


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    products = [
        values @ centroids.take(features, axis=0) for features, values in vectors
    ]
    return np.round(np.array(products, np.float64), 5).clip(0, 1)


def _classify(shared: Broadcast, docs: pa.RecordBatch) -> Columns:
    model: LanguageModel = shared.value
    results = []
    for vector in _iter_tfidf_vectors(docs["text"], model.idf):
        if not (len(vector[0]) and model.languages):
            results.append((UNDETERMINED, 0.0, True))
            continue
        cosines = _cosine_similarities([vector], model.centroids)[0]
        best = cosines.argmax()
        results.append(
            (model.languages[best], cosines[best], cosines[best] < model.floors[best])
        )
    return docs["doc_id"], *map(list, zip(*results))
