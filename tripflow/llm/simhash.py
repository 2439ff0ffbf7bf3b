"""Detect near-duplicate documents with SimHash: similar texts have fingerprints within a small Hamming distance."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import component_roots
from tripflow.llm.pigeonhole import find_spanning_edges
from tripflow.llm.rows import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    wrap_with_document_key,
    document_key_columns,
    split_by_bloom_filter,
    unwrap_rows,
)
from tripflow.llm.tasks import apply_arrow_udf, stored, stores_result
from tripflow.llm.words import shingle_hashes, iter_utf8_texts
from tripflow.operators.joins import join_salted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed 64-bit integer, setting each bit that is set in over half its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    hashes = shingle_hashes(words, min(shingle_words, len(words)))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `version`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected when their Hamming distance is at most `max_distance`. Identical fingerprints are
    searched only once, so exact duplicates add no search cost. Null and empty texts have fingerprint 0 and are
    matched normally. Duplicate rows are preserved. A row with a null id can connect others but never supplies
    the `component_id`. Texts are never truncated, other columns are not read, and empty input gives empty output.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        *DOCUMENT_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each of the `near_duplicate_groups`, unchanged.

    Ties between different texts with the same id are broken by text hash. Rows in single-row groups are not shuffled.
    """
    group_members = _select_duplicate_group_members(
        documents, shingle_words, max_distance
    )
    candidates, singletons = split_by_bloom_filter(
        wrap_with_document_key(documents).select(_document_key_struct(), "row"),
        group_members.select("document"),
    )
    deduplicated = deduplicate_by_key(candidates, ["document"]).join(
        group_members.filter("NOT stays"), "document", "left_anti"
    )
    return unwrap_rows(deduplicated.unionByName(singletons))


@stores_result
def _select_duplicate_group_members(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `document` key in a multi-row group, with `stays` flagging the one to keep."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    members = stored(
        _assign_components(documents, shingle_words, max_distance).select(
            *DOCUMENT_KEY, "root"
        )
    )
    groups = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    groups = stored(groups.filter("count > 1"))
    joined = join_salted(members, groups, ["root"], sizes=groups)
    return joined.select(
        _document_key_struct(), (sort_key == F.col("first")).alias("stays")
    ).distinct()


def _document_key_struct() -> Column:
    """Return the document key as a struct. Struct equality is null-safe, so one shuffle drops exact and near duplicates."""
    return (
        F.struct(*DOCUMENT_KEY)
        .cast("struct<doc_id: long, version: binary>")
        .alias("document")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")
    simhash = apply_arrow_udf(
        documents,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        "text",
    )
    doc_hashes = stored(
        documents.select(*document_key_columns(), simhash.alias("code"))
    )
    distinct_hashes = stored(
        doc_hashes.groupBy("code").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("count")
        )
    )

    roots = component_roots(
        find_spanning_edges(distinct_hashes, max_distance)
    ).withColumnRenamed("node", "code")
    hash_roots = distinct_hashes.join(roots, "code", "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    components = stored(
        hash_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("count")
        )
    )
    hash_components = join_salted(
        hash_roots, components.drop("count"), ["root"], sizes=components
    )
    return join_salted(
        doc_hashes, hash_components, ["code"], sizes=distinct_hashes
    ).withColumnRenamed("code", "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in iter_utf8_texts(texts)],
        pa.int64(),
    )
