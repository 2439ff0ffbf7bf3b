"""Tests that source mixing deterministically samples whole documents to meet each source's target."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import documents, has_conflicting_columns, with_conflicting_columns
from tripflow.llm import mixing, queries
from tripflow.llm.mixing import (
    closest_subset_sum,
    assign_cyclic_weights,
    fit_budget,
    mix,
    plan_mix,
)
from tripflow.llm.words import word_count
from tripflow.sources.literals import create_small_dataframe


@pytest.mark.parametrize("seed", range(40))
def test_closest_subset_sum_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 60, 4)
    counts = rng.integers(0, 6, 4)
    target = int(rng.integers(0, 250))
    selected_counts = closest_subset_sum(sizes, counts, target)
    subset_sums = (
        sizes @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    )
    assert (selected_counts <= counts).all() and (selected_counts >= 0).all()
    assert abs(sizes @ selected_counts - target) == min(
        abs(total - target) for total in subset_sums
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(0, 3000)
    counts = np.full(3000, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert selected_counts @ sizes == budget
    assert np.allclose(selected_counts[1:] / counts[1:], 1 / 3, atol=0.01)


@pytest.mark.parametrize("seed", range(30))
def test_fit_budget_is_optimal_for_a_few_long_documents(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(5000, 60_000, 9)
    counts = rng.integers(1, 4, 9)
    budget, subset_sums = int(
        rng.integers(2 * mixing.KNAPSACK_TOKENS, sizes @ counts)
    ), {0}
    for size in sizes.repeat(counts).tolist():
        subset_sums |= {total + size for total in subset_sums}
    selected_counts = fit_budget(sizes, counts, budget, rng)
    assert (selected_counts <= counts).all() and (selected_counts >= 0).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


@pytest.mark.parametrize("broadcast", [mixing.BROADCAST_CUTOFFS, 0])
def test_source_mix_matches_reference_redistribution_and_brute_force(
    spark, tmp_path, monkeypatch, broadcast
):
    monkeypatch.setattr(mixing, "BROADCAST_CUTOFFS", broadcast)
    sizes = {
        "": [7, 7, 30],
        "a": [900, 1100, 5000, 5000, 20_000],
        "b": [150_000, 17, 400],
        None: [40_000, 9000, 0],
    }
    rows = [
        (n, "w " * size, "en", source)
        for n, (source, size) in enumerate(
            (s, length) for s in sizes for length in sizes[s]
        )
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    totals, weights, targets = (
        {s: sum(sizes[s]) for s in sizes},
        dict(zip(sizes, itertools.cycle((5, 2, 1)))),
        {},
    )
    while True:
        words_per_weight = (sum(totals.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * totals[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * totals[source]
        }
        if not capped:
            break
        targets, weights = targets | capped, {
            source: weight for source, weight in weights.items() if source not in capped
        }
    targets |= {source: weight * words_per_weight for source, weight in weights.items()}

    actual = queries.source_mix(spark, str(tmp_path)).collect()
    for source, target in targets.items():
        source_rows, full_epochs = [
            row for row in actual if row.source == source
        ], target // totals[source]
        choices = itertools.product(
            (full_epochs, min(full_epochs + 1, 3)), repeat=len(source_rows)
        )
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(sizes[source])
        )
        min_error = min(
            abs(np.dot(choice, sizes[source]) - target) for choice in choices
        )
        assert abs(sum(row.taken for row in source_rows) - target) == pytest.approx(
            min_error
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [
        (n, "", "en", source)
        for n, source in enumerate(["é", "b", None, "B", "a10", "a9", "b"])
    ]
    weights = dict(assign_cyclic_weights(documents(spark, rows), (5, 2, 1)).collect())
    assert weights == {"B": 5, "a10": 2, "a9": 1, "b": 5, "é": 2, None: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with sources of 10, 100, 890, 2000 and 0 words, including null, empty and duplicate rows."""
    rows = [
        (0, "w " * 10, "en", "tiny"),
        (1, None, "en", "void"),
        (2, "", "en", "large"),
        (None, None, None, None),
    ]
    rows += [(10, "w " * 5, "en", "small")] * 20
    rows += [
        (100 + n, "w " * size, "en", None) for n, size in enumerate([*range(1, 41), 70])
    ]
    rows += [(200 + n, "w " * 10, "en", "large") for n in range(200)]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        ("tiny", 5.0),
        ("small", 1.0),
        (None, 5.0),
        ("large", 3.0),
        ("void", 9.0),
        ("absent", 9.0),
    ]
    return create_small_dataframe(spark, rows, "source string, weight double")


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    corpus, weights
):
    plan_df = plan_mix(corpus, weights, word_count("text")).cache()
    totals = (
        plan_df.groupBy("source", "source_size", "target")
        .agg(F.sum(F.col("size") * F.col("copies")))
        .collect()
    )
    # Capping "tiny" at 30 leaves 330 words per unit of weight, which caps "small" at 300; the rest split 2670 at 5:3.
    assert {source: tuple(rest) for source, *rest in totals} == {
        "tiny": (10, 30, 30),
        "small": (100, 300, 300),
        None: (890, 1668.75, 1669),
        "large": (2000, 1001.25, 1000),
        "void": (0, 0, 0),
    }
    assert plan_df.count() == corpus.count()
    assert plan_df.agg(F.max("copies")).first()[0] == 3
    assert has_conflicting_columns(plan_df)


def test_mix_depends_on_seed_but_not_partitioning(corpus, weights):
    def count_sampled_ids(df, seed):
        mixed_df = mix(df, weights, word_count("text"), seed=seed)
        assert mixed_df.columns == corpus.columns
        return Counter(row.doc_id for row in mixed_df.collect())

    baseline = count_sampled_ids(corpus, 1)
    assert (baseline[0], baseline[10]) == (3, 60)
    assert (
        baseline
        == count_sampled_ids(corpus.repartition(7), 1)
        != count_sampled_ids(corpus, 2)
    )


def test_rows_with_duplicate_ids_can_be_partially_sampled(spark, corpus):
    mixed_df = mix(
        corpus,
        create_small_dataframe(spark, [("small", 1.0)], "source string, weight double"),
        word_count("text"),
        0.045,
    )
    assert mixed_df.groupBy("doc_id").count().collect() == [(10, 27)]
    assert has_conflicting_columns(mixed_df)


def test_sources_without_positive_weight_are_excluded(spark, corpus):
    weights_df = create_small_dataframe(
        spark,
        [("large", 1.0), ("small", None), ("tiny", -1.0)],
        "source string, weight double",
    )
    mixed_df = mix(corpus, weights_df, word_count("text"), share=0.1)
    assert mixed_df.groupBy("source").count().collect() == [("large", 30)]
