"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "va", "dé", "ßu", "an", "ti", "por", "el")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "shard",
    "block",
    "count",
    "kept",
    "group",
    "matches",
    "secrets",
    "length",
    "rule",
    "a.b",
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and the conflicting columns."""
    return with_conflicting_columns(
        create_df(
            spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
        ).repartition(3)
    )


def edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short, multibyte, repetitive and very long text, plus one with a null ID."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "😀 ü\u00a0x\x00y",
        "la " * 400,
        "z" * 3000,
        text(9001, 90_000),
    ]
    return [*enumerate(texts, first_id), (None, text(9002, 80))]
