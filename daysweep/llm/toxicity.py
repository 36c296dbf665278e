"""Detect toxic passages as maximum-scoring segments and classify documents by their significance.

Each token is scored by its log-odds of occurring in toxic versus clean text, smoothed with
Dirichlet priors. A linear-time scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean
text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990 and 1993),
which gives a length-adjusted p-value for a document's passages.
"""

import math
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    is_valid_utf8,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from daysweep.llm.support.arguments import check_at_least, check_fraction
from daysweep.llm.support.arrays import (
    lengths_to_run_ids,
    run_start_indices,
    run_slices,
    mix64,
)
from daysweep.llm.support.batches import Columns, map_batches
from daysweep.llm.support.scratch import ScratchDir
from daysweep.llm.support.words import (
    WORD_PATTERN,
    EncodedWords,
    hash_strings,
    sanitize_text,
    split_words,
)

# Acceptable false positive rate on clean documents.
SIGNIFICANCE = 1e-3
STEM_LENGTH = 4
# Weight of the Dirichlet prior, in pseudo-counts.
PRIOR_WEIGHT = 3.0
# Tokens below this log-odds threshold indicate a topic or language rather than toxicity.
MIN_LOG_ODDS = 2.0

_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‘’…–—"
_CONTEXT_BITS = 64
_COUNTS_SCHEMA = (
    "token string, toxic long, clean long, toxic_contexts long, clean_contexts long"
)
_SCORES_SCHEMA = """doc_id long, score double, p_value double,
    passages array<struct<start: long, end: long, p_value: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of informative `tokens` and `stems` (key, log_odds); all others score `neutral`.

    A clean text of n tokens is expected to have `rate * n * exp(-x)` segments that score x or more.
    The distribution's scale is 1 because the scores are log-likelihood ratios.
    """

    tokens: pa.Table
    stems: pa.Table
    neutral: float
    rate: float


class Segment(NamedTuple):
    """A half-open range [`start`, `end`) of scores and their sum."""

    start: int
    end: int
    score: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 1_000_000,
    max_cues: int = 200_000,
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text) joined with `labels` (doc_id, toxic: 0 or 1).

    If there are more than `max_labels` labels, they are randomly sampled down to about that many so
    they can be broadcast, which avoids shuffling the text. The model keeps the `max_cues` tokens
    with the strongest evidence, and the same limit applies to stems.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Null and empty texts
    contribute nothing, and duplicate passages count roughly once. If either class is missing, the
    model flags nothing as toxic. Other columns are ignored.
    """
    check_at_least(1, max_labels=max_labels, max_cues=max_cues)
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    is_sampled = pmod(xxhash64("doc_id"), lit(max(1, doc_labels.count()))) < max_labels
    labelled = docs.select("doc_id", "text").join(
        broadcast(doc_labels.filter(is_sampled)), "doc_id"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        partial_counts = map_batches(
            labelled.select(sanitize_text("text"), "toxic"),
            _count_tokens,
            _COUNTS_SCHEMA,
        )
        counts = scratch.store(
            partial_counts.groupBy("token").agg(
                _effective_doc_count("toxic"), _effective_doc_count("clean")
            )
        )
        return _estimate_model(counts, max_cues)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Score each row of `docs` (doc_id, text), returning doc_id, score, p_value, passages, toxic.

    `p_value` is the probability of such passages in a clean text of the same length. `score` ranges
    from 0 to 1 and equals 0.5 at a p-value of `significance`; documents scoring at least 0.5 are
    `toxic`. `passages` lists the individually significant passages as zero-based, end-exclusive
    code point offsets.

    Texts of any length are scanned in full, without a shuffle. Null and empty texts score 0. Null
    and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    check_fraction(significance=significance)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    scores = map_batches(
        texts, partial(_score_documents, model, significance), _SCORES_SCHEMA
    )
    return scores.withColumn("toxic", col("score") >= 0.5)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Drop the rows of `docs` that `score_toxicity` would flag, scoring each row independently."""
    check_fraction(significance=significance)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        texts = pc.coalesce(batch["mended"], batch["row"].field("text"))
        p_values = [
            _combined_p_value(segments) for segments in _find_segments(model, texts)
        ]
        return [
            batch["row"].filter(
                _p_values_to_scores(np.array(p_values), significance) < 0.5
            )
        ]

    sanitized_text = when(is_valid_utf8("text"), None).otherwise(sanitize_text("text"))
    rows = docs.select(struct("*").alias("row"), sanitized_text.alias("mended"))
    return map_batches(rows, filter_batch, rows.select("row").schema.toDDL()).select(
        "row.*"
    )


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return the segments that outscore all their subsegments and lie in no longer such segment."""
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start, low = position, total
        total += score
        if score <= 0:
            continue
        lower_index = len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].low >= low:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].high >= total:
                break
            predecessor = candidates[lower_index]
            del candidates[lower_index:]
            start = predecessor.start
            low = predecessor.low
            lower_index = predecessor.lower
        candidates.append(_Candidate(start, position + 1, low, total, lower_index))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (`low`) and after (`high`) it.

    `lower` is the index of the nearest preceding candidate with a smaller `low`, or -1 if none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _PUNCTUATION
    ).dictionary_encode()
    return EncodedWords(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _count_tokens(docs: pa.RecordBatch) -> Columns:
    """Return the document count and a bitmap of hashed neighbour pairs per token and class."""
    tokens = _tokenize(docs["text"])
    vocab_size = max(1, len(tokens.distinct))
    doc_indices = lengths_to_run_ids(tokens.counts)
    is_clean = pc.invert(docs["toxic"]).cast(pa.int64()).to_numpy()

    doc_token_pairs = np.sort(doc_indices * vocab_size + tokens.codes)
    pair_docs, pair_tokens = np.divmod(
        doc_token_pairs[run_start_indices(doc_token_pairs)], vocab_size
    )
    n_docs = np.bincount(
        is_clean[pair_docs] * vocab_size + pair_tokens,
        minlength=2 * len(tokens.distinct),
    )

    hashes = hash_strings(tokens.distinct)[tokens.codes]
    is_doc_boundary = doc_indices[1:] != doc_indices[:-1]
    context_hashes = np.zeros(len(hashes), np.uint64)
    context_hashes[1:] += np.where(is_doc_boundary, 0, mix64(hashes[:-1]))
    context_hashes[:-1] += np.where(is_doc_boundary, 0, hashes[1:])
    bits = np.uint64(1) << mix64(context_hashes) % _CONTEXT_BITS
    context_bitmaps = np.zeros(len(n_docs), np.int64)
    np.bitwise_or.at(
        context_bitmaps,
        is_clean[doc_indices] * vocab_size + tokens.codes,
        bits.view(np.int64),
    )
    return tokens.distinct, *np.split(n_docs, 2), *np.split(context_bitmaps, 2)


def _effective_doc_count(label: str) -> Column:
    """Return a token's document count, capped at the distinct contexts estimated from its bitmap.

    Without the cap, every word of a toxic document with many near-duplicates would become a cue.
    """
    unset_fraction = 1 - bit_count(bit_or(f"{label}_contexts")) / _CONTEXT_BITS
    return least(
        F.sum(label), when(unset_fraction > 0, -_CONTEXT_BITS * log(unset_fraction))
    ).alias(label)


def _estimate_model(counts: DataFrame, max_cues: int) -> ToxicityModel:
    """Estimate log-odds, smoothing stems toward the corpus rate and tokens toward their stem.

    Stems also provide a fallback for unseen word forms.
    """
    toxic, clean = col("toxic"), col("clean")
    vocab_size, n_toxic, n_clean = counts.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    n_toxic = (n_toxic or 0) + 1
    n_clean = (n_clean or 0) + 1
    base_rate = n_toxic / (n_toxic + n_clean)
    n_observed = toxic + clean
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / n_observed / expected_rate)).otherwise(0.0)
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    posterior = (toxic + PRIOR_WEIGHT * coalesce("prior", lit(base_rate))) / (
        n_observed + PRIOR_WEIGHT
    )
    log_odds = log(posterior / (1 - posterior)) - math.log(base_rate / (1 - base_rate))
    # Among n uninformative tokens, fewer than one is expected to have a likelihood ratio above n.
    is_cue = (log_likelihood_ratio > math.log(vocab_size + 1)) & (
        log_odds >= MIN_LOG_ODDS
    )

    def collect_top_cues(df: DataFrame, key: str, *extra_columns: Column) -> pa.Table:
        top_cues = df.orderBy(log_likelihood_ratio.desc(), key).limit(max_cues)
        return top_cues.select(
            col(key).alias("key"), log_odds.alias("log_odds"), *extra_columns
        ).toArrow()

    counts = counts.withColumn("stem", substring("token", 1, STEM_LENGTH))
    stem_counts = counts.groupBy("stem").agg(
        F.sum(toxic / n_observed).alias("toxic"),
        F.sum(clean / n_observed).alias("clean"),
        lit(base_rate).alias("prior"),
    )
    stems = collect_top_cues(
        stem_counts.filter(is_cue), "stem", posterior.alias("prior")
    )
    priors = counts.sparkSession.createDataFrame(stems).select(
        col("key").alias("stem"), "prior"
    )
    tokens = collect_top_cues(
        counts.join(broadcast(priors), "stem", "left").filter(
            is_cue | isnotnull("prior")
        ),
        "token",
        (n_observed * posterior / n_toxic).alias("in_toxic"),
    )
    neutral, rate = _calibrate(
        tokens["log_odds"].to_numpy(), tokens["in_toxic"].to_numpy()
    )
    return ToxicityModel(tokens.drop("in_toxic"), stems.drop("prior"), neutral, rate)


def _calibrate(log_odds: np.ndarray, toxic_probs: np.ndarray) -> tuple[float, float]:
    """Return the shared score of non-cue tokens and the rate of high-scoring clean-text segments.

    The cumulative score is a random walk that decreases steadily and jumps up at cues. For such a
    walk, the rate is the squared drift in clean text divided by the drift in toxic text.
    """
    clean_probs = toxic_probs * np.exp(-log_odds)
    toxic_remainder, clean_remainder = (
        max(1 - probs.sum(), 1e-3) for probs in (toxic_probs, clean_probs)
    )
    neutral = min(math.log(toxic_remainder / clean_remainder), -1e-6)
    clean_drift = clean_probs @ log_odds + clean_remainder * neutral
    toxic_drift = toxic_probs @ log_odds + toxic_remainder * neutral
    rate = clean_drift**2 / toxic_drift if clean_drift < 0 < toxic_drift else 1.0
    return neutral, min(float(rate), 1.0)


def _score_documents(
    model: ToxicityModel, significance: float, docs: pa.RecordBatch
) -> Columns:
    segments_by_doc = _find_segments(model, docs["text"])
    p_values = np.array([_combined_p_value(segments) for segments in segments_by_doc])
    passages = [
        _locate(
            text,
            [
                segment
                for segment in segments
                if _combined_p_value([segment]) <= significance
            ],
        )
        for text, segments in zip(docs["text"], segments_by_doc)
    ]
    return (
        docs["doc_id"],
        _p_values_to_scores(p_values, significance),
        p_values,
        passages,
    )


def _p_values_to_scores(p_values: np.ndarray, significance: float) -> np.ndarray:
    """Map p-values to scores in [0, 1] using the odds (1 - p) / p relative to `significance`."""
    numerator = significance * (1 - p_values)
    return numerator / np.maximum(
        numerator + p_values * (1 - significance), np.finfo(float).tiny
    )


def _find_segments(model: ToxicityModel, texts: pa.Array) -> list[list[Segment]]:
    """Return each text's maximal segments as token ranges, with scores adjusted for text length."""
    tokens = _tokenize(texts)
    stems = pc.utf8_slice_codeunits(tokens.distinct, 0, STEM_LENGTH)
    vocab_log_odds = pc.coalesce(
        _look_up(tokens.distinct, model.tokens), _look_up(stems, model.stems)
    )
    log_odds = vocab_log_odds.to_numpy()[tokens.codes]
    cue_indices = np.flatnonzero(~np.isnan(log_odds))
    doc_indices = np.searchsorted(tokens.offsets, cue_indices, "right") - 1

    segments_by_doc: list[list[Segment]] = [[] for _ in range(len(texts))]
    for doc_slice in run_slices(doc_indices):
        doc_start, doc_end = tokens.offsets[doc_indices[doc_slice.start] :][:2]
        positions = cue_indices[doc_slice] - doc_start
        # Collapse the neutral tokens between two cues into a single scan step.
        steps = np.empty(2 * len(positions) - 1)
        steps[0::2] = log_odds[cue_indices[doc_slice]]
        steps[1::2] = (np.diff(positions) - 1) * model.neutral
        length_correction = math.log(model.rate * (doc_end - doc_start))
        segments_by_doc[doc_indices[doc_slice.start]] = [
            Segment(
                positions[start // 2],
                positions[end // 2] + 1,
                score - length_correction,
            )
            for start, end, score in find_maximal_segments(steps.tolist())
        ]
    return segments_by_doc


def _look_up(keys: pa.Array, table: pa.Table) -> pa.ChunkedArray:
    return table["log_odds"].take(pc.index_in(keys, table["key"].cast(keys.type)))


def _combined_p_value(segments: list[Segment]) -> float:
    """Return the p-value of the sum of the top r segment scores.

    Uses the most significant r, with a multiple-testing correction for that choice.
    """
    log_expected = 700.0
    sorted_scores = sorted((segment.score for segment in segments), reverse=True)
    for rank, total in enumerate(accumulate(sorted_scores), 1):
        if rank > 1 and total <= rank:
            break
        log_factorials = math.lgamma(rank + 1) + math.lgamma(rank)
        log_expected = min(
            log_expected,
            (rank - 1) * math.log(2 * max(total, 1)) - total - log_factorials,
        )
    return -math.expm1(-math.exp(log_expected))


def _locate(text: pa.Scalar, segments: list[Segment]) -> list[tuple]:
    if not segments:
        return []
    spans = np.fromiter(
        map(re.Match.span, re.finditer(WORD_PATTERN, text.as_py())), (np.int64, 2)
    )
    return [
        (
            spans[segment.start, 0],
            spans[segment.end - 1, 1],
            _combined_p_value([segment]),
        )
        for segment in segments
    ]
