"""Tests for operator scratch disk usage, shuffled columns, and skew handling when one key has a third of the corpus."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpora import documents, random_text
from tripflow.llm import (
    anchors,
    components,
    queries,
    reply_trees,
    rows,
    simhash,
    substrings,
)
from tripflow.llm.tasks import make_record_batch, stored
from tripflow.operators import joins
from tripflow.queries.inputs import read
from tripflow.sources.scratch import get_shared_folder


def scratch_file_sizes(spark) -> dict[Path, int]:
    return {
        path: path.stat().st_size
        for path in Path(get_shared_folder(spark)).rglob("*.parquet")
    }


def shuffle_columns(plan) -> list[str]:
    """Return the schema string of each shuffle exchange in a physical plan."""
    node_schemas = [plan.schema().simpleString()] * (plan.nodeName() == "Exchange")
    return node_schemas + [
        schema
        for n in range(plan.children().size())
        for schema in shuffle_columns(plan.children().apply(n))
    ]


@pytest.fixture
def shuffles(configure):
    """Return a function that lists a DataFrame's shuffle schemas, with automatic broadcast joins and AQE disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    return lambda df: shuffle_columns(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def watch_joins(monkeypatch, shuffles):
    """Spy on a module's salted joins on given keys, recording the hottest key's total and maximum per-task row counts."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)

    def install_spy(module, watched_keys):
        def join_spy(left, right, keys, *args, **kwargs):
            joined_df = joins.join_salted(left, right, keys, *args, **kwargs)
            if keys == watched_keys:
                counts_df = joined_df.groupBy(*keys, F.spark_partition_id()).count()
                hot_key_stats.append(
                    max(
                        counts_df.groupBy(keys)
                        .agg(F.sum("count"), F.max("count"))
                        .drop(*keys)
                        .collect()
                    )
                )
            return joined_df

        hot_key_stats = []
        monkeypatch.setattr(module, "join_salted", join_spy)
        return hot_key_stats

    return install_spy


def test_stages_leave_no_corpus_copy_in_scratch(spark, medium_data, tmp_path):
    docs_df = read(spark, medium_data, "documents")
    initial_files = scratch_file_sizes(spark)
    corpus_bytes = (Path(medium_data) / "documents.parquet").stat().st_size
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, medium_data).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            sum(
                size
                for path, size in scratch_file_sizes(spark).items()
                if path not in initial_files
            )
            < corpus_bytes / 10
        ), name


def test_pipeline_deletes_each_intermediate_result_after_writing_the_next(
    spark, small_data, monkeypatch
):
    initial_files = scratch_file_sizes(spark)
    table_counts = []

    def count_scratch_tables() -> int:
        return len(
            {
                path.parent
                for path in scratch_file_sizes(spark)
                if path not in initial_files
            }
        )

    def copy_stage(_spark, docs_df, _folder):
        table_counts.append(count_scratch_tables())
        return stored(stored(docs_df))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    assert (
        corpus_pipeline.run(spark, small_data).count()
        == read(spark, small_data, "documents").count()
    )
    assert [*table_counts, count_scratch_tables()] == [0, 1, 1, 1, 1]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.mix_sources, corpus_pipeline.pack_sequences]
)
def test_text_and_token_ids_are_not_shuffled(spark, small_data, shuffles, stage):
    shuffle_schemas = shuffles(
        stage(spark, read(spark, small_data, "documents"), small_data)
    )
    assert not any(
        "string" in schema or "binary" in schema for schema in shuffle_schemas
    )


@pytest.mark.parametrize("query", [queries.chat_digests, queries.conversation_repairs])
def test_conversation_text_is_shuffled_once(spark, small_data, shuffles, query):
    assert (
        sum("text:string" in schema for schema in shuffles(query(spark, small_data)))
        == 1
    )


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(rows.FILTER_WORDS, 1400), (1, 10_001)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(rows, "FILTER_WORDS", words)
    df = spark.range(10_001).select(F.nullif("id", F.lit(10_000)).alias("key"), "id")
    candidates, non_matches = (
        split_df.collect()
        for split_df in rows.split_by_bloom_filter(
            df, df.filter("id % 10 = 0").select("key")
        )
    )
    assert sorted(row.id for row in candidates + non_matches) == list(range(10_001))
    assert all(row.id % 10 for row in non_matches) and len(candidates) <= most_suspects


@pytest.mark.parametrize(
    "ids",
    [range(3000), [n if n % 3 else 0 for n in range(3000)]],
    ids=["copies", "repeats"],
)
def test_hot_anchor_does_not_skew_seed_buckets(ids):
    texts = [random_text(n if n % 3 else 0, 13).encode() for n in range(3000)]
    batch = make_record_batch(doc_id=list(ids), version=[0] * 3000, text=texts)
    bucket_sizes = np.zeros(10_000, int)
    for task in range(10):
        for seed_batch in anchors._bucket_seeds(
            [batch.slice(300 * task, 300)],
            len(bucket_sizes),
            anchors.CROWDED_SEEDS,
            13,
            6,
        ):
            bucket_sizes[seed_batch["bucket"]] += [
                len(seeds) for seeds in seed_batch["seeds"].to_pylist()
            ]
    assert bucket_sizes.max() <= bucket_sizes.sum() / 25


@pytest.mark.parametrize(
    ("module", "query", "key"),
    [
        (substrings, queries.substring_dedup, "reseed"),
        (queries, queries.token_totals, "digest"),
        (simhash, queries.simhash_groups, "code"),
    ],
)
def test_salted_join_spreads_duplicate_documents_across_tasks(
    spark, tmp_path, watch_joins, module, query, key
):
    # Document 0 shares most of the duplicated text, so it is chosen as the source but contains no matching window.
    duplicate_text = random_text(0, 13)
    corpus = [(0, f"other {duplicate_text.partition(' ')[2]}")]
    corpus += [
        (n, random_text(n, 13) if n % 3 else duplicate_text) for n in range(1, 600)
    ]
    documents(spark, corpus).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    hot_key_stats = watch_joins(module, [key])
    query(spark, str(tmp_path))
    hot_key_rows, max_task_rows = hot_key_stats[0]
    assert hot_key_rows >= 199 and max_task_rows < hot_key_rows / 2


def test_salted_join_spreads_large_component_edges_across_tasks(spark, watch_joins):
    hot_key_stats = watch_joins(components, ["low"])
    star_df = spark.range(1, 301).select(
        F.col("id").alias("high"), F.lit(0).cast("long").alias("low")
    )
    assert sorted(components.component_roots(star_df).collect()) == [
        (node, 0) for node in range(1, 301)
    ]
    hot_key_rows, max_task_rows = hot_key_stats[0]
    assert hot_key_rows == 300 and max_task_rows < hot_key_rows / 2


def test_salted_join_spreads_replies_to_one_message_across_tasks(spark, watch_joins):
    hot_key_stats = watch_joins(reply_trees, ["conv_id", "above"])
    # A synthetic question with 300 replies; the last reply has the highest score.
    messages = [(1, 0, None, 0.0, "user", "Which?")]
    messages += [
        (1, n, 0, float(n), "assistant", f"Number {n}.") for n in range(1, 301)
    ]
    schema = "conv_id long, message_id long, parent_id long, score double, role string, text string"
    best_path_df = reply_trees.select_best_paths(
        spark.createDataFrame(messages, schema)
    )
    assert sorted(best_path_df.select("position", "text").collect()) == [
        (1, "Which?"),
        (2, "Number 300."),
    ]
    hot_key_rows, max_task_rows = hot_key_stats[0]
    assert hot_key_rows == 300 and max_task_rows < hot_key_rows / 2
