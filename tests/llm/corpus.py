"""Small corpora shared across operator tests. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daysweep.sources.datasets import create_small_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = """
    band block bucket cell copies count digest first grade home host hub kept key length lot
    n_bytes n_links node offset others part rank root row score size space target tile toxic
    vector weight wrapper
""".split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random three-syllable words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(count)]


def random_text(seed: int, count: int = 100) -> str:
    """Generate a text of `count` random words."""
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = random_text(999, 150_000)

# Null and blank texts, null ids, a duplicate row, a duplicate text, extreme ids and a 1 MB text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (None, random_text(1)),
    (None, None),
    (4, random_text(2)),
    (4, random_text(2)),
    (5, random_text(2)),
    (-(2**63), "Ünḯcode 漢字 😀 \0 <|endoftext|>"),
    (2**63 - 2, "one"),
    (6, LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text` with three partitions."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_numbered_documents_df(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of EDGE_CASE_ROWS with the conflicting columns added."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
