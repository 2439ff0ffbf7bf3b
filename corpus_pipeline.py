"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage except the
last preserves its input columns, including extra ones, and empty input produces empty output.
Texts are never truncated. The first stage drops null and empty texts, and the second removes duplicate rows.
A null language is treated as unlabelled, and a null source as a separate source. Later stages also accept
such rows when called directly; see their docstrings. Stages materialise only narrow intermediate tables of
decisions, except for the last, which stores the token ids that its result reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import language, mixing, packing, simhash, substrings
from tripflow.llm.queries import SOURCE_WEIGHTS, default_tokenizer
from tripflow.llm.rows import unwrap_rows
from tripflow.llm.tasks import stored_result
from tripflow.llm.words import word_count
from tripflow.queries.inputs import read


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose top language is less likely than all others combined.

    The model is trained on the documents' own labels, so a fully unlabelled corpus raises `NoLabelsError`.
    If there are only two languages and they tie, the document is kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (4-word shingles, linked at Hamming distance <= 4).

    Null and empty texts form one cluster. Identical rows are deduplicated, and ties on id are broken by text digest.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, update `n_chars`, and drop documents that lose every word.

    Null and empty texts pass through unchanged. Rows with the same id are not deduplicated against each other.
    """
    deduped = substrings.remove_repeated_spans(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unwrap_rows(
        deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        text=F.col("text"),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so word counts per source follow the cyclic weights 5, 2 and 1.

    Null and empty texts count as zero words and appear once per full pass over their source. Size ties use a seeded random order.
    """
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the resulting pieces, with their `ids`, into 4096-token sequences.

    A null or empty text yields one piece containing only the EOS token. Pieces of equal length are packed in id order.
    """
    return packing.pack(packing.split_into_pieces(docs, default_tokenizer(spark)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each output as Parquet for the next stage.

    A stage's input and intermediate tables are released once its output is written, so only the final result remains.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return stored_result(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
