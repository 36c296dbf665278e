"""Report queries that run each corpus operator on a full `<table>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from daysweep.llm.embeddings import embedding_groups
from daysweep.llm.extraction.hosts import extract_articles, infer_wrappers
from daysweep.llm.language import fit_languages, identify_languages
from daysweep.llm.mixing import cyclic_weights, document_sizes, mix_sources
from daysweep.llm.near_duplicates import near_duplicate_groups
from daysweep.llm.packing import pack_pieces, token_pieces
from daysweep.llm.repeats import find_repeats
from daysweep.llm.similarity import Similarity
from daysweep.llm.token_counts import length_histogram, length_profile
from daysweep.llm.toxicity import fit_toxicity, score_toxicity
from daysweep.sources.datasets import read_dataset

SOURCE_WEIGHTS = (1, 2, 3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        docs, read_dataset(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the wrapper inferred for its host."""
    pages = read_dataset(spark, data_dir, "pages")
    articles = extract_articles(pages, infer_wrappers(pages))
    return articles.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with word-bigram similarity of at least 0.8."""
    docs = read_dataset(spark, data_dir, "documents")
    return near_duplicate_groups(docs, Similarity(shingle_words=2, threshold=0.8))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copies per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    sizes = document_sizes(read_dataset(spark, data_dir, "documents"))
    mix = mix_sources(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report what each context length would retain."""
    return length_profile(length_histogram(read_dataset(spark, data_dir, "documents")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = token_pieces(read_dataset(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings, linking those with the same label and cosine similarity of at least 0.93."""
    return embedding_groups(
        read_dataset(spark, data_dir, "embeddings"), least_cosine=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("cosine").alias("score"),
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in an earlier document."""
    return find_repeats(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
