"""Shared helpers for vector operators: validation, matrix conversion, query batching and top-k ranking."""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tasks import stored_for_now, stored_result

INT64_RANGE = range(-(2**63), 2**63)
# Target size of each broadcast query batch, regardless of the total number of queries.
WAVE_BYTES = 16 << 20


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))


def select_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as `vector`) from rows with a non-null ID and only finite components.

    Rows are deduplicated by ID, keeping the smallest vector. Float arrays keep their type, which halves
    shuffle and storage size; other numeric types are cast to double.
    """
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float else F.col("embedding").cast("array<double>")
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
        )
        .filter(F.col("vec_id").isNotNull() & is_finite("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padding rows to the longest vector or at least `min_width`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Return floor(scale * x) for each component x, as arbitrary-precision Python integers."""

    def quantize_component(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    return np.frompyfunc(quantize_component, 1, 1)(vectors)


def assign_block(key_col: str, num_blocks: Column | int) -> Column:
    """Hash `key_col` to assign each row to one of `num_blocks` blocks of roughly equal size."""
    return F.pmod(F.xxhash64(key_col), num_blocks).cast("int")


def search_in_batches(
    queries: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    other_bytes: int = 32,
) -> DataFrame:
    """Run `search_fn` on query batches small enough to broadcast, and union the results.

    Each query has a `query_id`, a `vector` and up to `other_bytes` of other data. The index is scanned in place
    once per batch, so disk usage does not grow with the number of queries times the number of index rows.
    """
    with stored_for_now(queries) as query_df:
        total_bytes = query_df.agg(
            F.zeroifnull(F.sum(8 * F.size("vector") + other_bytes))
        ).first()[0]
        num_batches = total_bytes // WAVE_BYTES + 1
        batches = (
            query_df.filter(assign_block("query_id", num_batches) == batch_id)
            for batch_id in range(num_batches)
        )
        return reduce(
            DataFrame.union,
            [
                stored_result(query_df.sparkSession, partial(search_fn, batch))
                for batch in batches
            ],
        )


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top `k` rows per query with their `rank`, breaking ties by lowest `vec_id`.

    Each task applies the limit locally before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
