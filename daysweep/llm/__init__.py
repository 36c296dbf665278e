"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. It requires the `llm` extra.
"""

from daysweep.llm.embeddings import embedding_groups
from daysweep.llm.extraction.hosts import extract_articles, infer_wrappers
from daysweep.llm.fingerprints import aligned_passages, fingerprint_documents, likeness
from daysweep.llm.language import LanguageModel, fit_languages, identify_languages
from daysweep.llm.mixing import (
    cyclic_weights,
    document_sizes,
    mix_sources,
    mixed_documents,
)
from daysweep.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from daysweep.llm.packing import pack_pieces, packed_sequences, token_pieces
from daysweep.llm.repeats import find_repeats, remove_repeats
from daysweep.llm.similarity import Similarity
from daysweep.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from daysweep.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

__all__ = [
    "LanguageModel",
    "Similarity",
    "ToxicityModel",
    "aligned_passages",
    "cyclic_weights",
    "document_sizes",
    "drop_near_duplicates",
    "drop_toxic",
    "embedding_groups",
    "extract_articles",
    "find_repeats",
    "fingerprint_documents",
    "fit_languages",
    "fit_toxicity",
    "identify_languages",
    "infer_wrappers",
    "length_histogram",
    "length_profile",
    "length_quantiles",
    "likeness",
    "mix_sources",
    "mixed_documents",
    "near_duplicate_groups",
    "pack_pieces",
    "packed_sequences",
    "remove_repeats",
    "score_toxicity",
    "token_pieces",
    "truncated_totals",
]
