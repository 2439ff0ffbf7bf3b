"""Approximate nearest neighbour search over an inverted file (IVF) index with adaptive dimension sampling.

Vectors are randomly rotated and stored in blocks of dimensions. The first few dimensions of a rotated difference
vector are then a random sample of it, so after each block a hypothesis test can prune a candidate whose partial
distance is too large for a neighbour. See Gao and Long, "High-Dimensional Approximate Nearest Neighbor
Search: with Reliable and Efficient Distance Comparison Operations", SIGMOD 2023.

Searching never shuffles the inverted lists. Each query batch is broadcast once to the tasks that scan them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import (
    Batches,
    make_record_batch,
    apply_arrow_udf,
    map_batches,
    map_groups,
    pack_arrays,
    shared_for_now,
    stored,
    stored_for_now,
    unpack_arrays,
)
from tripflow.llm.vectors import (
    top_k_per_query,
    assign_block,
    select_finite_vectors,
    search_in_batches,
    to_matrix,
)
from tripflow.sources.literals import create_small_dataframe

# Maximum sample size for fitting the centroids and the probe count. All vectors are still indexed.
SAMPLE_ROWS = 16_384
TARGET_RECALL = 0.97
BLOCK_DIMENSIONS = 16
# The probability that one test prunes a true neighbour decays exponentially in the square of this value.
PRUNING_MARGIN = 2.1
# Approximate number of vectors per chunk. Chunking spreads the scan of a skewed list across many tasks.
CHUNK_ROWS = 512

_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_CALIBRATION_QUERIES = 400
_BATCH_ROWS = 1024
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class IvfModel:
    """The rotation matrix, the list centroids in the original space, and the number of lists probed per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def fitted(self, vectors: pa.Array) -> np.ndarray:
        """Convert the vectors to a matrix with the dimensionality of the index."""
        return to_matrix(vectors, len(self.rotation))


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index: the broadcast model (`geometry`), the list `sizes`, and the materialised list `chunks`."""

    geometry: Broadcast
    sizes: np.ndarray
    chunks: DataFrame


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    chunk_rows: int = CHUNK_ROWS,
    seed: int = 0,
) -> NeighbourIndex:
    """Index every `embedding` by its `vec_id`, with enough probes to reach `target_recall` at `k` on the sample.

    Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate ids keep their smallest vector. Other columns are not read.
    Empty input produces an empty index.
    """
    spark = embeddings.sparkSession
    with stored_for_now(_filter_valid_vectors(embeddings)) as vectors:
        total, dimensions = vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        # Downsample first so the sort that picks the sample stays small, regardless of the partition count.
        downsampled = vectors.where(
            assign_block("vec_id", max(total // (2 * sample_rows), 1)) == 0
        )
        sample = (
            downsampled.orderBy(F.xxhash64("vec_id", F.lit(seed)))
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        model = fit_ivf_model(
            to_matrix(sample, dimensions),
            total,
            k,
            target_recall,
            np.random.default_rng(seed),
        )
        geometry = spark.sparkContext.broadcast(model)

        def assign_list_ids(batch: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centroids(
                    geometry.value.fitted(batch), geometry.value.centroids
                ),
                pa.int32(),
            )

        assigned = vectors.withColumn(
            "list_id", apply_arrow_udf(vectors, assign_list_ids, "int", "vector")
        )
        list_sizes = _list_sizes(assigned, len(model.centroids))
        # Safe to broadcast: the sample size limit also bounds the number of lists.
        chunk_counts = create_small_dataframe(
            spark,
            list(enumerate((-(-list_sizes // chunk_rows)).tolist())),
            "list_id int, chunks int",
        )
        chunked = assigned.join(F.broadcast(chunk_counts), "list_id")
        chunked = chunked.withColumn(
            "chunk", assign_block("vec_id", F.greatest("chunks", F.lit(1)))
        )
        build_chunk = partial(_build_chunk, geometry=geometry)
        chunks = map_groups(
            chunked, ["list_id", "chunk"], build_chunk, "list_id int, content binary"
        )
        return NeighbourIndex(geometry, list_sizes, stored(chunks))


def nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    caution: float = PRUNING_MARGIN,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query as `query_id`, `rank`, `vec_id` and `score`.

    The query's own id is excluded. The score is the exact Euclidean distance, with ties broken by smaller id.
    A query gets fewer than `k` rows only if the index has too few vectors. Queries are validated as in
    `build_index`, and those with more dimensions than the index are dropped. The nearest lists are scanned
    first, and their k-th distance becomes the pruning radius for the remaining lists.
    """
    geometry, list_sizes = index.geometry, index.sizes
    valid_queries = (
        _filter_valid_vectors(queries)
        .where(F.size("vector") <= len(geometry.value.rotation))
        .toDF("query_id", "vector")
    )

    def route_queries(vectors: pa.Array) -> pa.Array:
        list_type = pa.list_(pa.int32())
        return pa.array(
            _select_probe_lists(geometry.value, list_sizes, vectors, k),
            pa.struct([("near", list_type), ("far", list_type)]),
        )

    def search(query_batch: DataFrame) -> DataFrame:
        near_probes = query_batch.withColumns(
            {"radius": F.lit(float("inf")), "lists": F.col("lists.near")}
        )
        near_results = _search_query_batch(index, near_probes, k, caution)
        radii = near_results.where(F.col("rank") == k).select(
            "query_id", F.col("score").alias("radius")
        )
        far_probes = query_batch.join(radii, "query_id").withColumn(
            "lists", F.col("lists.far")
        )
        return top_k_per_query(
            near_results.union(_search_query_batch(index, far_probes, k, caution)),
            F.col("score"),
            k,
        )

    probe_lists = apply_arrow_udf(
        valid_queries,
        route_queries,
        "struct<near: array<int>, far: array<int>>",
        "vector",
    )
    return search_in_batches(
        valid_queries.withColumn("lists", probe_lists),
        search,
        other_bytes=4 * (geometry.value.probes + k) + 32,
    )


def fit_ivf_model(
    sample: np.ndarray,
    total: int,
    k: int,
    target_recall: float,
    rng: np.random.Generator,
) -> IvfModel:
    """Fit about sqrt(`total`) k-means centroids and tune the probe count to reach `target_recall` on the sample."""
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    sample = rng.permutation(np.unique(sample, axis=0))
    num_lists = min(int(total**0.5), len(sample) // _SAMPLE_ROWS_PER_LIST)
    if num_lists < 2 or len(sample) <= 2 * k:
        return IvfModel(rotation, np.zeros((1, dimensions)), 1)

    # Hold the calibration queries out of training, or the lists would fit them better than real queries.
    calibration_queries, training = np.split(
        sample, [min(_CALIBRATION_QUERIES, len(sample) // 4)]
    )
    centroids = training[:num_lists].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(training, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, training)
        cluster_sizes = np.bincount(assignments, minlength=num_lists)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )

    assignments = _find_nearest_centroids(training, centroids)
    required_probes = []
    for query in calibration_queries[:, None]:
        list_ranks = (
            _relative_squared_distances(query, centroids)[0].argsort().argsort()
        )
        required_probes.append(
            list_ranks[
                assignments[
                    np.argpartition(_relative_squared_distances(query, training)[0], k)[
                        :k
                    ]
                ]
            ]
            + 1
        )
    return IvfModel(
        rotation,
        centroids,
        int(np.quantile(required_probes, target_recall, method="higher")),
    )


def prune_candidates(
    queries: np.ndarray, radii: np.ndarray, blocks: np.ndarray, caution: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) index pairs that pass every pruning test.

    `queries` and `blocks` are both rotated and have shape (block, vector, dimension). After d of D dimensions
    the squared distance is estimated as D / d times the partial squared distance. The hypothesis "within the
    radius" is rejected when that estimate exceeds the square of radius * (1 + caution / sqrt(d)).
    """
    query_idx, row_idx = np.divmod(
        np.arange(queries.shape[1] * blocks.shape[1]), blocks.shape[1]
    )
    # Add a tolerance so rounding error from the rotation cannot prune a tie at the radius.
    squared_radii = (
        radii + 1e-9 * (radii + np.sqrt((queries**2).sum(axis=(0, 2))))
    ) ** 2
    partial_distances = np.zeros(len(row_idx))
    for blocks_scanned, (query_block, candidate_block) in enumerate(
        zip(queries, blocks, strict=True), 1
    ):
        differences = query_block[query_idx] - candidate_block[row_idx]
        partial_distances += np.einsum("ij,ij->i", differences, differences)
        threshold_ratio = (
            blocks_scanned
            / len(blocks)
            * (1 + caution / (blocks_scanned * blocks.shape[2]) ** 0.5) ** 2
        )
        keep_mask = partial_distances <= squared_radii[query_idx] * min(
            threshold_ratio, 1
        )
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
        partial_distances = partial_distances[keep_mask]
    return query_idx, row_idx


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return select_finite_vectors(
        embeddings.where(F.exists("embedding", lambda x: x != 0))
    )


def _select_probe_lists(
    geometry: IvfModel, list_sizes: np.ndarray, vectors: pa.Array, k: int
) -> Iterator[tuple]:
    """Yield, per query, the nearest lists that together hold `k` other vectors and the remaining lists to probe."""
    for vector in geometry.fitted(vectors)[:, None]:
        probe_order = (
            _relative_squared_distances(vector, geometry.centroids)[0]
            .argsort()
            .astype(np.int32)
        )
        probe_order = probe_order[list_sizes[probe_order] > 0]
        num_near_lists = np.searchsorted(list_sizes[probe_order].cumsum(), k + 1) + 1
        yield probe_order[:num_near_lists], probe_order[
            num_near_lists : geometry.probes
        ]


def _search_query_batch(
    index: NeighbourIndex, query_batch: DataFrame, k: int, caution: float
) -> DataFrame:
    """Return the top `k` matches for each query in the batch, scanning its `lists` and pruning by its `radius`."""
    with shared_for_now(query_batch.sparkSession, query_batch.toArrow()) as queries:
        scan = partial(
            _scan_chunks, queries=queries, geometry=index.geometry, k=k, caution=caution
        )
        candidates = map_batches(
            index.chunks, scan, "query_id long, vec_id long, score double"
        )
        return stored(top_k_per_query(candidates, F.col("score"), k))


def _scan_chunks(
    batches: Batches, queries: Broadcast, geometry: Broadcast, k: int, caution: float
) -> Batches:
    query_ids, radii = (
        queries.value[name].to_numpy() for name in ("query_id", "radius")
    )
    vectors = geometry.value.fitted(queries.value["vector"])
    probe_lists = queries.value["lists"].combine_chunks()
    query_blocks = _rotate_into_blocks(vectors, geometry.value)
    probed_list_ids = probe_lists.flatten().to_numpy()
    queries_by_list = np.arange(len(query_ids)).repeat(
        probe_lists.value_lengths().to_numpy()
    )[probed_list_ids.argsort(kind="stable")]
    queries_by_list = np.split(
        queries_by_list,
        np.bincount(probed_list_ids, minlength=len(geometry.value.centroids)).cumsum(),
    )
    for batch in batches:
        for list_id, content in zip(
            batch["list_id"].to_pylist(), batch["content"], strict=True
        ):
            chunk = unpack_arrays(content.as_py())
            blocks = chunk["blocks"].astype(float)
            step = max(_PAIR_BATCH_SIZE // len(chunk["ids"]), 1)
            for start in range(0, len(queries_by_list[list_id]), step):
                query_subset = queries_by_list[list_id][start : start + step]
                query_idx, row_idx = prune_candidates(
                    query_blocks[:, query_subset],
                    radii[query_subset] + chunk["slack"],
                    blocks,
                    caution,
                )
                not_self_match = (
                    query_ids[query_subset[query_idx]] != chunk["ids"][row_idx]
                )
                query_idx = query_subset[query_idx[not_self_match]]
                row_idx = row_idx[not_self_match]
                scores = np.sqrt(
                    ((vectors[query_idx] - chunk["vectors"][row_idx]) ** 2).sum(axis=1)
                )
                order = np.lexsort((chunk["ids"][row_idx], scores, query_idx))
                top_k = order[
                    np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
                ]
                yield make_record_batch(
                    query_id=query_ids[query_idx[top_k]],
                    vec_id=chunk["ids"][row_idx[top_k]],
                    score=scores[top_k],
                )


def _build_chunk(rows: pa.Table, geometry: Broadcast) -> pa.Table:
    """Serialise a chunk with float32 rotated blocks. Its `slack` widens search radii to cover the rounding error."""
    vectors = geometry.value.fitted(rows["vector"])
    float32_info = np.finfo(np.float32)
    exact_blocks = _rotate_into_blocks(vectors, geometry.value)
    blocks = exact_blocks.clip(float32_info.min, float32_info.max).astype(np.float32)
    slack = np.sqrt(len(blocks) * ((blocks - exact_blocks) ** 2).sum(axis=(0, 2)).max())
    vectors = vectors.astype(rows["vector"].type.value_type.to_pandas_dtype())
    content = pack_arrays(
        ids=rows["vec_id"].to_numpy(), vectors=vectors, blocks=blocks, slack=slack
    )
    return pa.table({"list_id": rows["list_id"][:1], "content": [content]})


def _rotate_into_blocks(vectors: np.ndarray, geometry: IvfModel) -> np.ndarray:
    rotated = np.pad(
        vectors @ geometry.rotation, ((0, 0), (0, -vectors.shape[1] % BLOCK_DIMENSIONS))
    )
    return np.ascontiguousarray(
        np.hsplit(rotated, rotated.shape[1] // BLOCK_DIMENSIONS)
    )


def _list_sizes(rows: DataFrame, num_lists: int) -> np.ndarray:
    list_ids, counts = (
        column.to_numpy()
        for column in rows.groupBy("list_id").count().toArrow().columns
    )
    return np.bincount(list_ids, counts, num_lists).astype(np.int64)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
    return np.concatenate(
        [
            _relative_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _relative_squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, omitting each vector's own squared norm (a constant per row)."""
    return np.einsum("ij,ij->i", targets, targets) - 2 * vectors @ targets.T
