"""Tests that compare vector search results with brute-force search."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from corpora import embeddings, with_conflicting_columns
from tripflow.llm import impact_search, neighbours, queries
from tripflow.queries.inputs import read

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [float("nan"), 1.0]),
    (-4, [float("-inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(
    vectors: dict[int, np.ndarray],
    query_ids: list[int],
    k: int,
    score_fn,
    sort_sign: int,
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = score_fn(matrix, vectors[query_id])
        top_indices = [
            i for i in np.lexsort((ids, sort_sign * scores)) if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(rows)


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> list[tuple]:
    return brute_force_top_k(
        vectors,
        query_ids,
        k,
        lambda matrix, query: np.sqrt(((matrix - query) ** 2).sum(axis=1)),
        1,
    )


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_and_exact_distances_when_a_third_of_vectors_are_identical(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(40, 50))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 50)) / 2
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).astype(float)))
    query_ids = list(range(0, 3000, 5))
    df = embeddings(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )
    index = neighbours.build_index(df, sample_rows=1000, chunk_rows=100)
    actual = sorted(
        neighbours.nearest_neighbours(index, df.filter("vec_id % 5 = 0")).collect()
    )
    expected = brute_force_neighbours(vectors, query_ids, 10)
    assert index.sizes.sum() == 3000
    assert index.geometry.value.probes < len(index.sizes) / 2
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert [row for row in actual if row.query_id % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert all(
        r.score
        == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]))
        for r in actual
    )


def test_recall_on_generated_embeddings(spark, medium_data):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in read(spark, medium_data, "embeddings").collect()
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert (
        recall(queries.approximate_neighbours(spark, medium_data).collect(), expected)
        >= 0.9
    )


def test_pruning_drops_distant_vectors_by_first_block_and_keeps_near_ones():
    rng = np.random.default_rng(0)
    blocks = rng.normal(size=(4, 1000, 16))
    blocks *= (
        np.repeat([0.99, 3.0], 500)[:, None]
        / np.sqrt((blocks**2).sum(axis=(0, 2)))[:, None]
    )
    # Without its later blocks, a distant vector would often be within the radius, so only early pruning can remove it.
    blocks[1:, 500:] = 0
    blocks[0, 500:] *= 0.9 / np.linalg.norm(blocks[0, 500:], axis=1, keepdims=True)
    _, candidate_indices = neighbours.prune_candidates(
        np.zeros((4, 1, 16)), np.ones(1), blocks, neighbours.PRUNING_MARGIN
    )
    assert len(candidate_indices) >= 495
    assert candidate_indices.max() < 500


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (2, [9.0, 9.0]),
        (3, [6.0, 4.0]),
        (4, [0.0, 4.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*rows, *INVALID_VECTORS, (5, [0.0, -0.0]), (6, [])])
    )
    actual = neighbours.nearest_neighbours(neighbours.build_index(df), df).collect()
    vectors = {
        1: np.array([3.0, 4]),
        2: np.array([3.0, 0]),
        3: np.array([6.0, 4]),
        4: np.array([0.0, 4]),
    }
    assert sorted(actual) == brute_force_neighbours(vectors, [1, 2, 3, 4], 10)


@pytest.mark.parametrize("spread", [0.02, 0.3, 1e5])
def test_top_k_is_exact_with_ties_and_coarse_impacts(spark, spread):
    points = (
        (np.random.default_rng(1).normal(size=(900, 12)) * spread)
        .astype(np.float32)
        .astype(float)
    )
    points[::3], points[10] = points[0], 0
    df = embeddings(spark, list(enumerate(points.tolist())))
    actual_df = impact_search.search_top_k(
        impact_search.build_index(df, shard_rows=400), df.filter("vec_id % 2 = 0"), 5
    )
    vectors = dict(enumerate(np.floor(points * 64).astype(np.int64)))
    assert sorted(actual_df.collect()) == brute_force_top_k(
        vectors, list(range(0, 900, 2)), 5, np.dot, -1
    )


def test_candidate_search_terminates_early_and_prunes_most_rows():
    vectors = np.floor(np.random.default_rng(2).normal(size=(4000, 64)) * 8).astype(
        np.int64
    )
    shard = impact_search.index_shard(vectors)
    candidate_mask, segments_read = impact_search.find_candidates(
        shard, vectors[:30], 20
    )
    scores = vectors @ vectors[:30].T
    assert (np.diff(np.abs(shard["impacts"])) <= 0).all()
    assert candidate_mask[scores >= np.sort(scores, axis=0)[-20]].all()
    assert shard["starts"][segments_read] < 0.9 * len(shard["postings"])
    assert candidate_mask.mean() <= 0.05


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [0.0, 1.0, 3e38]),
    ]
    df = with_conflicting_columns(embeddings(spark, [*rows, *INVALID_VECTORS]))
    actual = impact_search.search_top_k(
        impact_search.build_index(df, shard_rows=2), df
    ).collect()
    vectors = {1: [64, -1], 2: [32, 0], 3: [0, 0], 4: [0, 0], 5: [0, 64]}
    assert sorted(actual) == brute_force_top_k(vectors, list(vectors), 20, np.dot, -1)


def test_large_magnitude_vectors_are_valid_queries_and_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [3e7, 0.0]), (2, [0.5, 0.5]), (20, [0.0, 3e7])]
    df = embeddings(spark, rows)
    actual = impact_search.search_top_k(
        impact_search.build_index(df), df.filter("vec_id % 20 = 0")
    ).collect()
    vectors = {vec_id: [int(64 * x) for x in vector] for vec_id, vector in rows}
    assert len(actual) == 6 and sorted(actual) == brute_force_top_k(
        vectors, [0, 20], 20, np.dot, -1
    )


def test_overflow_raises_only_for_returned_scores(spark):
    df = embeddings(spark, [(1, [2.0**40]), (2, [-(2.0**40)]), (3, [1.0])])
    index = impact_search.build_index(df)
    query_df = df.filter("vec_id = 1")
    assert impact_search.search_top_k(index, query_df, k=1).collect() == [
        (1, 1, 3, 2**52)
    ]
    with pytest.raises(OverflowError, match="64 bits"):
        impact_search.search_top_k(index, query_df, k=2)
    with pytest.raises(PythonException, match="64 bits"):
        impact_search.search_top_k(index, embeddings(spark, [(9, [2.0**40])]), k=1)


def test_query_batching_and_thresholds_from_earlier_shards_preserve_results(
    spark, monkeypatch
):
    monkeypatch.setattr("tripflow.llm.vectors.WAVE_BYTES", 4000)
    points = np.random.default_rng(3).integers(-2, 3, (600, 4)).astype(float) + 0.5
    df = embeddings(spark, list(enumerate(points.tolist())))
    query_ids = list(range(0, 600, 6))
    query_df = df.filter("vec_id % 6 = 0")
    num_shards = 3 * spark.sparkContext.defaultParallelism
    actual_df = impact_search.search_top_k(
        impact_search.build_index(df, shard_rows=600 // num_shards), query_df, 5
    )
    assert sorted(actual_df.collect()) == brute_force_top_k(
        dict(enumerate((points * 64).astype(int))), query_ids, 5, np.dot, -1
    )
    index = neighbours.build_index(df, sample_rows=20, chunk_rows=100)
    assert sorted(
        neighbours.nearest_neighbours(index, query_df).collect()
    ) == brute_force_neighbours(dict(enumerate(points)), query_ids, 10)
