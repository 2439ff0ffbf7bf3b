"""Tests for the built-in queries and the corpus pipeline on generated, hand-crafted and empty tables."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from compare import assert_matches_sql
from corpora import (
    documents,
    has_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tripflow.llm import queries
from tripflow.llm.language import NoLabelsError
from tripflow.llm.tasks import stored
from tripflow.queries.inputs import read

SQL_FILES = sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))
QUERIES = [
    queries.substring_dedup,
    queries.approximate_neighbours,
    queries.source_mix,
    queries.token_totals,
    queries.exact_top_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.packed_pieces,
    queries.simhash_groups,
    queries.chat_digests,
    queries.centroid_clusters,
    queries.balanced_pieces,
    queries.conversation_repairs,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def corpus(spark, small_data) -> list:
    return sorted(read(spark, small_data, "documents").collect())


@pytest.fixture(scope="module")
def token_ids(corpus) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )
    return {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in corpus
    }


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, medium_data, statement):
    # These two columns depend on the chat template, which the reference SQL does not model.
    result = getattr(queries, statement.stem)(spark, medium_data).drop(
        "formatted_chars", "branch"
    )
    assert_matches_sql(result, medium_data, statement.read_text())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, small_data, tmp_path, query):
    for name in (
        "documents.parquet",
        "labels.parquet",
        "embeddings.parquet",
        "conversations.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(small_data) / name).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_token_totals_match_reference_counts(spark, small_data, corpus, token_ids):
    def count_tokens(rows) -> Counter:
        return sum(
            (
                Counter({(row.source, row.lang): len(token_ids[row.doc_id])})
                for row in rows
            ),
            Counter(),
        )

    totals = queries.token_totals(spark, small_data).collect()
    actual = [
        {(row.source, row.lang): row.tokens for row in totals if row.batch == batch}
        for batch in (1, 2)
    ]
    assert actual == [
        count_tokens(corpus),
        count_tokens({row.text: row for row in reversed(corpus)}.values()),
    ]


def test_token_totals_handles_edge_cases(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, None, None, None), (4, "a " * 300_000)]
    rows += [(5, "a a"), (5, "a a"), (6, "a a"), (None, "a a")]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    totals = queries.token_totals(spark, str(tmp_path)).filter("batch > 0").collect()
    actual = {(row.batch, row.source): (row.documents, row.tokens) for row in totals}
    assert actual == {
        (1, "web"): (7, 300_008),
        (1, None): (1, 0),
        (2, "web"): (5, 300_006),
    }


def test_packed_piece_checksums_match_token_ids(spark, small_data, token_ids):
    pieces = queries.packed_pieces(spark, small_data).collect()
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    for row in pieces:
        ids = np.array([*token_ids[row.doc_id], 1][row.start : row.start + 4096], "<u4")
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= total_tokens // 4096 + 2


def test_source_mix_meets_per_source_targets(spark, medium_data):
    sources = (
        queries.source_mix(spark, medium_data)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert all(
        abs(sampled_size - target) <= 0.002 * target
        for _, _, target, sampled_size in sources
    )


def test_fingerprints_are_sixteen_hex_digits(spark, small_data, corpus):
    groups = queries.simhash_groups(spark, small_data)
    assert groups.filter(F.col("fingerprint").rlike("^[0-9a-f]{16}$")).count() == len(
        corpus
    )


def test_each_stage_handles_its_injected_cases(spark, small_data, corpus):
    words = [word for row in corpus if row.lang == "en" for word in row.text.split()]
    # Build synthetic documents from randomly sampled corpus words, so the only duplicates are the injected ones.
    texts = [
        " ".join(np.random.default_rng(seed).choice(words, 1500)) for seed in range(6)
    ]
    passage = " ".join(texts[0].split()[100:160])
    rows = [(n, text, "en", "ab"[n % 2]) for n, text in enumerate(texts[:5])]
    rows += [
        (10, None),
        (11, ""),
        (12, "1234 !!!"),
        (20, texts[1]),
        (20, texts[1]),
        (21, texts[2] + " the"),
    ]
    rows += [(30, f"{texts[5]} {passage}", None, None), (31, passage, "en", "a")]
    docs = with_conflicting_columns(documents(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs, small_data))
        )
    lang_filtered, deduped, span_deduped, mixed, packed = (
        result.collect() for result in results
    )

    assert all(
        result.dtypes == docs.dtypes and has_conflicting_columns(result)
        for result in results[:-1]
    )
    assert sorted(row.doc_id for row in lang_filtered) == [
        0,
        1,
        2,
        3,
        4,
        20,
        20,
        21,
        30,
        31,
    ]
    assert sorted(row.doc_id for row in deduped) == [0, 1, 2, 3, 4, 30, 31]
    assert [(row.text, row.n_chars) for row in sorted(span_deduped)] == [
        (text, len(text)) for text in texts
    ]
    assert Counter(row.source for row in mixed) == {"a": 4, "b": 1, None: 1}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_each_stage_handles_null_empty_and_long_texts_in_isolation(spark, small_data):
    long_text = random_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "w w w"),
        (4, long_text, None),
        (5, f"{random_text(2, 9)} {long_text[:500]}"),
    ]
    docs = stored(documents(spark, rows))
    lang_filtered, deduped, span_deduped, mixed, packed = (
        sorted(stage(spark, docs, small_data).collect())
        for _, stage in corpus_pipeline.STAGES
    )
    inputs = sorted(docs.collect())
    assert (lang_filtered, deduped, span_deduped[:4], mixed) == (
        inputs[2:],
        [inputs[0], *inputs[2:]],
        inputs[:4],
        inputs,
    )
    assert len(span_deduped[4].text.split()) <= 10
    assert [row.length for row in packed[:2]] == [1, 1] and sum(
        row.length for row in packed
    ) > 300_000


def test_pipeline_rejects_unlabelled_corpus(spark, tmp_path):
    documents(spark, [(1, "some words", None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(NoLabelsError):
        corpus_pipeline.run(spark, str(tmp_path))
