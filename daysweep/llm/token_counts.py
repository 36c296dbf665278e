"""Count tokens once and derive all length statistics from an exact histogram.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram stays small.
Its suffix sums give the totals, the quantiles and the tokens retained at any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from daysweep.llm.support.arguments import check_at_least, check_fraction
from daysweep.llm.support.batches import Columns, map_batches
from daysweep.llm.support.scratch import materialize
from daysweep.llm.support.windows import sum_before
from daysweep.llm.support.words import sanitize_text
from daysweep.llm.tokens import ENCODING_BATCH_BYTES, get_encoder, tokenizer_path

_LENGTHS_PER_BUCKET = 256


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return the document count (`n_docs`) for each token `length` of the `text` column.

    All rows are counted, including duplicates, and texts are not truncated. Null and empty texts
    have length 0. Other columns are ignored, and empty input gives empty output. `tokenizer` is a
    file path readable by every executor. Histograms of several corpora can be combined by union.
    """
    count_lengths = partial(_count_lengths, tokenizer or tokenizer_path())
    texts = docs.select(sanitize_text("text"))
    return materialize(
        _merge_histogram(
            map_batches(
                texts, count_lengths, "length long, n_docs long", ENCODING_BATCH_BYTES
            )
        )
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to the histogram, treating each length as the context limit.

    `docs_longer` counts truncated documents; `tokens_kept` and `tokens_cut` count retained and
    removed tokens. Up to the next length, raising the limit by one retains `docs_longer` more
    tokens. `quantile` is the fraction of documents that fit, and `total_docs` and `total_tokens`
    are corpus totals.
    """
    length, n_docs = col("length"), col("n_docs")
    bucketed = _merge_histogram(histogram).withColumns(
        {"n_tokens": length * n_docs, "band": floor(length / _LENGTHS_PER_BUCKET)}
    )
    # Sum within length buckets so that the unpartitioned window sees only one row per bucket.
    bucket_totals = bucketed.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    )
    global_window = Window.orderBy(desc("band"))
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_suffix_sums = bucket_totals.select(
        "band",
        sum_before("n_docs", global_window).alias("docs_beyond"),
        sum_before("n_tokens", global_window).alias("tokens_beyond"),
        F.sum("n_docs").over(unbounded_window).alias("total_docs"),
        F.sum("n_tokens").over(unbounded_window).alias("total_tokens"),
    )
    bucket_window = Window.partitionBy("band").orderBy(length.desc())
    docs_longer = col("docs_beyond") + sum_before("n_docs", bucket_window)
    tokens_cut = (
        col("tokens_beyond")
        + sum_before("n_tokens", bucket_window)
        - length * docs_longer
    )
    return bucketed.join(bucket_suffix_sums, "band").select(
        length,
        n_docs,
        docs_longer.alias("docs_longer"),
        ((col("total_docs") - docs_longer) / col("total_docs")).alias("quantile"),
        (col("total_tokens") - tokens_cut).alias("tokens_kept"),
        tokens_cut.alias("tokens_cut"),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_cut` for each context `limit`.

    All three are 0 for an empty corpus.
    """
    check_at_least(1, number_of_limits=len(limits))
    check_at_least(0, limit=min(limits))

    def build_totals_struct(limit: int) -> Column:
        is_longer = col("length") > limit
        docs_cut = col("docs_longer") + col("n_docs")
        # Among lengths above the limit, the smallest has the largest suffix sums.
        tokens_cut = _max_where(
            col("tokens_cut") + (col("length") - limit) * docs_cut, is_longer
        )
        return struct(
            lit(limit).cast("long").alias("limit"),
            _max_where(docs_cut, is_longer).alias("docs_cut"),
            (_max_where(col("total_tokens"), lit(True)) - tokens_cut).alias(
                "tokens_kept"
            ),
            tokens_cut.alias("tokens_cut"),
        )

    return profile.agg(
        array(*map(build_totals_struct, limits)).alias("answers")
    ).select(inline("answers"))


def length_quantiles(profile: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `length` covering each `quantile` of documents (null if no documents)."""
    check_at_least(1, number_of_quantiles=len(quantiles))

    def build_quantile_struct(quantile: float) -> Column:
        check_fraction(quantile=quantile)
        required_docs = col("total_docs") * Decimal(str(quantile))
        covers_quantile = col("total_docs") - col("docs_longer") >= required_docs
        min_length = F.min(when(covers_quantile, col("length")))
        return struct(
            lit(float(quantile)).alias("quantile"), min_length.alias("length")
        )

    return profile.agg(
        array(*map(build_quantile_struct, quantiles)).alias("answers")
    ).select(inline("answers"))


def _count_lengths(tokenizer: str, docs: pa.RecordBatch) -> Columns:
    return np.unique(get_encoder(tokenizer).count(docs["text"]), return_counts=True)


def _merge_histogram(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def _max_where(value: Column, condition: Column) -> Column:
    return coalesce(F.max(when(condition, value)), lit(0))
