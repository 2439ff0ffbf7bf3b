"""K-means clustering with integer centroids and Orchard's nearest-neighbour search.

Each centroid has a list of the other centroids sorted by distance. For each vector, the search scans the list of
the nearest centroid so far and switches lists whenever it finds a closer one. By the triangle inequality, a
centroid more than twice as far from the current one as the vector is cannot be as close, so the scan stops there.
See Orchard, "A Fast Nearest-Neighbor Search Algorithm", 1991.

Each iteration is one pass over the data, in which every task reduces its vectors to partial sums. All arithmetic
is exact, so the result does not depend on the partitioning.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    to_record_batches,
    shared_for_now,
    stored,
)
from tripflow.llm.vectors import INT64_RANGE, is_finite, to_matrix, quantize
from tripflow.sources.literals import create_small_dataframe

SCALE = 256

# Doubles represent integers below this limit exactly, with a safety margin. Larger values use Python ints.
_EXACT_FLOAT_LIMIT = 2.0**50
_SENTINEL_DISTANCE = 10**100
# The sum of this many values below `_EXACT_FLOAT_LIMIT` fits in 64 bits.
_BATCH_ROWS = 2048
_DIGIT_BITS = 32
_DIGIT_SCHEMA = pa.schema(
    dict.fromkeys(("cluster", "dimension", "place", "digit"), pa.int64())
)


@dataclass(frozen=True)
class Orchard:
    """Search index of each centroid's `neighbours`, nearest first, with their squared distances in `gaps`."""

    centroids: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "Orchard":
        """Build the index from a matrix of doubles or Python ints. Each list ends with an infinite distance."""
        distances = np.array(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        np.fill_diagonal(distances, np.inf)
        neighbours = distances.argsort(axis=1, kind="stable")
        return cls(
            centroids, neighbours, np.take_along_axis(distances, neighbours, axis=1)
        )

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, squared distance and visited mask. Ties go to the lower index."""
        nearest, cursors = np.zeros((2, len(vectors)), np.intp)
        distances = _squared_norms(vectors - self.centroids[0])
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0], active = True, np.arange(len(vectors))
        while active.size:
            # A centroid at exactly twice the distance could still tie.
            active = active[
                self.gaps[nearest[active], cursors[active]] <= 4 * distances[active]
            ]
            next_neighbours = self.neighbours[nearest[active], cursors[active]]
            cursors[active] += 1
            is_unvisited = ~visited[active, next_neighbours]
            rows = active[is_unvisited]
            candidates = next_neighbours[is_unvisited]
            visited[rows, candidates] = True
            candidate_distances = _squared_norms(
                vectors[rows] - self.centroids[candidates]
            )
            is_better = (candidate_distances < distances[rows]) | (
                (candidate_distances == distances[rows]) & (candidates < nearest[rows])
            )
            (
                nearest[rows[is_better]],
                distances[rows[is_better]],
                cursors[rows[is_better]],
            ) = (candidates[is_better], candidate_distances[is_better], 0)
        return nearest, distances, visited


@dataclass(frozen=True)
class Centroids:
    """One row of Python ints per cluster, in the quantized space `floor(vector * scale)`."""

    points: np.ndarray
    scale: float

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's cluster and exact squared distance, and each cluster's vector sum followed by its count.

        The search uses doubles. It is rerun with arbitrary-precision integers for the few vectors that are large
        enough, or far enough from every centroid, to risk rounding errors.
        """
        quantized = np.floor(
            vectors.clip(-float(_SENTINEL_DISTANCE), float(_SENTINEL_DISTANCE))
            * self.scale
        )
        clusters, float_distances, _ = self._quick.search(quantized)
        is_exact = (float_distances < _EXACT_FLOAT_LIMIT) & (
            np.abs(quantized).max(axis=1) < _EXACT_FLOAT_LIMIT
        )
        distances = (
            np.where(is_exact, float_distances, 0).astype(np.int64).astype(object)
        )
        sums = np.zeros(self.points.shape, np.int64)
        np.add.at(sums, clusters[is_exact], quantized[is_exact].astype(np.int64))
        sums = sums.astype(object)
        if not is_exact.all():
            fallback_vectors = quantize(vectors[~is_exact], self.scale)
            clusters[~is_exact], distances[~is_exact], _ = self._unbounded.search(
                fallback_vectors
            )
            np.add.at(sums, clusters[~is_exact], fallback_vectors)
        return (
            clusters,
            distances,
            np.column_stack([sums, np.bincount(clusters, minlength=len(sums))]),
        )

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's components, formatted as comma-separated decimal integers."""
        return [
            sha256(",".join(map(str, point)).encode()).hexdigest()
            for point in self.points
        ]

    @cached_property
    def _quick(self) -> Orchard:
        return Orchard.of(
            self.points.clip(-_SENTINEL_DISTANCE, _SENTINEL_DISTANCE).astype(float)
        )

    @cached_property
    def _unbounded(self) -> Orchard:
        return Orchard.of(self.points)


def fit_centroids(
    embeddings: DataFrame,
    clusters: int,
    rounds: int,
    dimensions: int,
    scale: float = SCALE,
    seed: int = 0,
) -> Centroids:
    """Fit k-means centroids to the `embedding` values with exactly `dimensions` finite, non-null components.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, with null ids last and
    ties broken by vector. Fewer vectors than `clusters` yield fewer centroids, and empty input yields none. Each
    iteration moves a centroid to the floored mean of its vectors, or leaves it unchanged if its cluster is empty.
    Duplicate rows are all counted.
    """
    if clusters < 1 or dimensions < 1:
        raise ValueError("There must be a cluster and a dimension.")
    vectors = _filter_valid_vectors(embeddings, dimensions)
    points = quantize(
        to_matrix(_sample_initial_centroids(vectors, clusters, seed), dimensions), scale
    )
    for _ in range(rounds if len(points) else 0):
        totals = _aggregate_cluster_totals(vectors, Centroids(points, scale))
        sums, counts = totals[:, :-1], totals[:, -1:]
        points = np.where(counts > 0, sums // np.maximum(counts, 1), points)
    return Centroids(points, scale)


def assign_clusters(embeddings: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each valid embedding to its nearest centroid, breaking ties by the lower cluster id.

    Returns `vec_id`, `cluster`, squared `distance`, `cluster_inertia`, `inertia` and `centroid_sha256`. The
    inertia columns sum the squared distances within the cluster and across all clusters, respectively.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    Vectors of any magnitude are supported; `OverflowError` is raised only if the inertia does not fit in 64 bits.
    """
    spark = embeddings.sparkSession
    vectors = _filter_valid_vectors(embeddings, centroids.points.shape[1])
    vectors = vectors.filter(F.lit(len(centroids.points) > 0))
    with shared_for_now(spark, centroids) as broadcast_centroids:
        assignment = apply_arrow_udf(
            vectors,
            partial(_find_nearest_centroids, centroids=broadcast_centroids),
            "struct<cluster: int, distance: long>",
            "vector",
        )
        assigned = stored(
            vectors.select("vec_id", assignment.alias("home")).select(
                "vec_id", "home.*"
            )
        )

    cluster_inertias = dict(
        assigned.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(28)")))
        .collect()
    )
    inertia = sum(map(int, cluster_inertias.values()))
    digests = centroids.digests()
    if inertia >= INT64_RANGE[-1]:
        raise OverflowError(
            "The clusters' inertia does not fit into 64 bits. Use a smaller scale."
        )
    stats_rows = [
        (cluster, int(total), inertia, digests[cluster])
        for cluster, total in cluster_inertias.items()
    ]
    cluster_stats = create_small_dataframe(
        spark,
        stats_rows,
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(cluster_stats), "cluster").select(
        *assigned.columns, *cluster_stats.columns[1:]
    )


def _filter_valid_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return vectors.filter((F.size("vector") == dimensions) & is_finite("vector"))


def _sample_initial_centroids(
    vectors: DataFrame, count: int, seed: int
) -> pa.ChunkedArray:
    """Return up to `count` vectors with the smallest seeded hashes.

    Only hashes with enough leading zeros are sorted, which keeps the sort small regardless of the number of tasks.
    """
    hashed = vectors.withColumn(
        "draw", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    )
    leading_zeros = len(f"{vectors.count() // (4 * count):x}") - 1
    while True:
        candidates = (
            hashed.filter(F.col("draw").startswith("0" * leading_zeros))
            if leading_zeros
            else hashed
        )
        sample = (
            candidates.orderBy(F.asc_nulls_last("draw"), "vector")
            .limit(count)
            .toArrow()["vector"]
        )
        if len(sample) == count or not leading_zeros:
            return sample
        leading_zeros -= 1


def _aggregate_cluster_totals(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Aggregate per-cluster sums and counts across tasks, encoded as 32-bit digits to avoid overflow in Spark."""
    totals = np.zeros(np.add(centroids.points.shape, (0, 1)), object)
    with shared_for_now(vectors.sparkSession, centroids) as broadcast_centroids:
        encode_totals = partial(_encode_partial_totals, centroids=broadcast_centroids)
        digits = map_batches(
            vectors.select("vector"),
            encode_totals,
            "cluster long, dimension long, place long, digit long",
        )
        for cluster, dimension, bit_offset, digit in (
            digits.groupBy("cluster", "dimension", "place").sum("digit").collect()
        ):
            totals[cluster, dimension] += digit << bit_offset
    return totals


def _encode_partial_totals(batches: Batches, centroids: Broadcast) -> Batches:
    totals = sum(
        batch_totals
        for batch in batches
        for _, _, batch_totals in _assign_in_batches(batch["vector"], centroids.value)
    )
    digits = (
        (
            *index,
            bit_offset,
            (1 if total > 0 else -1)
            * ((abs(total) >> bit_offset) % (1 << _DIGIT_BITS)),
        )
        for index, total in np.ndenumerate(np.asarray(totals, object))
        for bit_offset in range(0, total.bit_length(), _DIGIT_BITS)
    )
    return to_record_batches(digits, _DIGIT_SCHEMA)


def _find_nearest_centroids(vectors: pa.Array, centroids: Broadcast) -> pa.Array:
    clusters, distances, _ = map(
        np.concatenate, zip(*_assign_in_batches(vectors, centroids.value), strict=True)
    )
    # A distance clamped to the int64 maximum is rejected later by the inertia overflow check.
    fields = [
        clusters.astype(np.int32),
        np.minimum(distances, INT64_RANGE[-1]).astype(np.int64),
    ]
    return pa.StructArray.from_arrays(fields, ["cluster", "distance"])


def _assign_in_batches(vectors: pa.Array, centroids: Centroids) -> map:
    rows = to_matrix(vectors, centroids.points.shape[1])
    return map(centroids.assign, np.array_split(rows, len(rows) // _BATCH_ROWS + 1))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
