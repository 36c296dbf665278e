"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input data directory.
All but the last preserve the input columns, including any beyond doc_id, text and source.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from daysweep import llm
from daysweep.llm.queries import SOURCE_WEIGHTS
from daysweep.llm.support.scratch import ScratchDir, materialize
from daysweep.sources.datasets import read_dataset


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on `labels` and drop toxic documents. Null and empty texts are kept."""
    return llm.drop_toxic(
        docs, llm.fit_toxicity(docs, read_dataset(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster.

    Duplicate rows are kept once. Rows with no words or no id never match and are always kept.
    """
    return llm.drop_near_duplicates(
        docs, llm.Similarity(shingle_words=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document and recompute `n_chars`.

    Documents whose text is removed entirely are dropped. Null or empty input text is kept as "".
    """
    deduped_df = llm.remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row 0 to 3 times so source word counts follow cyclic weights 1, 2, 3, 1, ...

    The null source sorts last. Documents with no words add nothing to the mix and are dropped.
    """
    sizes = llm.document_sizes(docs)
    mix = llm.mix_sources(sizes, llm.cyclic_weights(sizes, SOURCE_WEIGHTS))
    return llm.mixed_documents(docs, mix)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token `ids` and position in a 2048-token sequence.

    Null or empty text yields only the end token. `llm.packed_sequences` concatenates the chunks.
    """
    return llm.pack_pieces(llm.token_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mix_sources", resample_by_source_weight),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    docs = read_dataset(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
