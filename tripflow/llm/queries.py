"""Queries that run the corpus operators on a directory of Parquet tables with production parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding) and `conversations` (conv_id, turn, role, text). Tokenizer files are loaded from the directory
set in the TOKENIZER_DIR environment variable.
"""

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    balanced_packing,
    chat,
    clustering,
    conversation_repair,
    impact_search,
    language,
    mixing,
    neighbours,
    packing,
    quality,
    reply_trees,
    simhash,
    substrings,
)
from tripflow.llm.tasks import stored
from tripflow.llm.token_rollups import (
    TokenRollup,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tripflow.llm.tokens import BroadcastTokenizer, broadcast_tokenizer, token_count
from tripflow.llm.words import word_count, split_words
from tripflow.operators.joins import join_salted
from tripflow.queries.inputs import read
from tripflow.sources.scratch import generate_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
# Heuristic for estimating a document's token count before it is tokenised.
BYTES_PER_TOKEN = 4


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = substrings.remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every vector whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    documents = read(spark, data_dir, "documents")
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation, and return counts and digests computed from the formatted output."""
    return chat.summarise_formatted_conversations(
        chat.format_conversations(
            reply_trees.thread_turns(read(spark, data_dir, "conversations"))
        )
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token totals after each of three batches: ingestion, tokenisation and exact deduplication.

    Batch 0 inserts every document with a count estimated from its byte length, batch 1 updates it to the actual
    count, and batch 2 deletes each document whose text duplicates that of a document with a smaller id.

    Null text is treated as empty: it has zero tokens and duplicates any other null or empty text. Very long text
    is counted in full. Rows with the same id or a null id are not deleted as duplicates of each other.
    """
    documents = read(spark, data_dir, "documents")
    tokenizer = default_tokenizer(spark)
    token_counts = stored(
        documents.select(
            "doc_id",
            "source",
            "lang",
            F.lit(tokenizer.version).alias("tokenizer"),
            token_count(documents, tokenizer).alias("tokens"),
            F.ceil(F.octet_length("text") / BYTES_PER_TOKEN).alias("estimate"),
            F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"),
        )
    )
    estimates = token_counts.withColumn("tokens", F.col("estimate"))
    digest_groups = token_counts.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("count")
    )
    duplicate_groups = stored(digest_groups.filter("count > 1"))
    duplicates = join_salted(
        token_counts, duplicate_groups, ["digest"], sizes=duplicate_groups
    ).filter("doc_id > first")

    rollup = TokenRollup(spark, generate_scratch_path(spark, "token_totals"))
    batches = [
        build_insert_deltas(estimates),
        build_update_deltas(estimates, token_counts),
        build_delete_deltas(duplicates),
    ]
    for batch_id, deltas in enumerate(batches):
        rollup.commit(batch_id, deltas)
    history = (
        rollup.totals(batch_id).select(F.lit(batch_id).alias("batch"), "*")
        for batch_id in range(len(batches))
    )
    return reduce(DataFrame.union, history)


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty integer inner products for every vector whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return impact_search.search_top_k(
        impact_search.build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of four folds held out."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality.score_quality(
        documents.select("doc_id", "text"), quality.train_quality(documents, labels)
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with one of three folds held out."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    model = language.train_language_model(documents.filter(~is_held_out))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's placement and token id checksum."""
    pieces = packing.split_into_pieces(
        read(spark, data_dir, "documents"), default_tokenizer(spark)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 40 centroids in five iterations and return each vector's cluster and squared distance, plus the inertia."""
    embeddings = read(spark, data_dir, "embeddings")
    centroids = clustering.fit_centroids(
        embeddings, clusters=40, rounds=5, dimensions=64, seed=2
    )
    return clustering.assign_clusters(embeddings, centroids)


def balanced_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into nearly full 1024-token sequences, returning each piece's placement and token id checksum."""
    tokenizer = default_tokenizer(spark, BYTE_TOKENIZER_FILE)
    pieces = balanced_packing.pack_evenly(read(spark, data_dir, "documents"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits that make its roles alternate."""
    return conversation_repair.build_repair_report(
        conversation_repair.plan_repairs(read(spark, data_dir, "conversations"))
    )


def default_tokenizer(
    spark: SparkSession, name: str = TOKENIZER_FILE
) -> BroadcastTokenizer:
    """Load a tokenizer from TOKENIZER_DIR and broadcast it for token counting and packing."""
    return broadcast_tokenizer(spark, Path(os.environ["TOKENIZER_DIR"]) / name)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
