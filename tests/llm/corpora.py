"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.literals import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "version",
    "copy",
    "bounds",
    "cut",
    "code",
    "found",
    "given",
    "draw",
    "rank",
    "a.b",
)


def random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_small_dataframe(
        spark, rows_with_defaults, DOCUMENT_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column whose value is its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def has_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged in every row."""
    return all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMNS
    )


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding) tuples."""
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
