"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each shard groups its postings into segments, one per dimension and quantised impact, in descending order of
absolute impact. A search adds whole segments to score accumulators. By the Cauchy-Schwarz inequality, the remaining
contribution to a score is bounded by the query norm times the vector's residual norm, which the shard stores per
impact level. The search terminates early once this bound prunes all but a few candidates, then rescores them exactly.

Shards are not shuffled; queries are broadcast to them in batches. A few shards are searched first, and each query's
k-th best score so far becomes a threshold that lets later shards terminate sooner and return fewer rows.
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
    map_batches,
    map_groups,
    pack_arrays,
    to_record_batches,
    shared_for_now,
    stored,
    unpack_arrays,
)
from tripflow.llm.vectors import (
    INT64_RANGE,
    top_k_per_query,
    assign_block,
    select_finite_vectors,
    search_in_batches,
    to_matrix,
    quantize,
)
from tripflow.sources.literals import create_small_dataframe

SCALE = 64
IMPACT_LEVELS = 48
# Approximate number of vectors per shard, and number of queries scored against a shard at a time.
SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 256

# Scanning more segments is cheaper than rescoring until at most this many candidates per result remain.
_CANDIDATES_PER_RESULT = 10
# Skip pruning while the median residual norm exceeds this fraction of the median full norm.
_PRUNING_UNREAD_CUTOFF = 0.2
# Below this norm, scores and bounds fit in int64. Larger vectors are always rescored with arbitrary precision.
_LARGE_NORM = 2.0**30
# Score thresholds are updated each time the number of searched shards grows by this factor.
_GROWTH_FACTOR = 16
_SHARDS_PER_FILE = 64
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class ImpactIndex:
    """Materialised `shards`, with ids below `count`, of vectors quantised as floor(`scale` * x)."""

    shards: DataFrame
    count: int
    scale: float


def build_index(
    embeddings: DataFrame, scale: float = SCALE, shard_rows: int = SHARD_ROWS
) -> ImpactIndex:
    """Index each `embedding`, of any magnitude, by `vec_id`, quantising each component x as floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are
    zero-padded. Duplicate ids are resolved by keeping the smallest vector. Other columns are not read.
    Empty input produces an index that returns no results.
    """
    num_shards = embeddings.count() // shard_rows + 1
    # Shards are CPU-heavy relative to their size, so write enough files to keep all cores busy during search.
    num_files = max(
        4 * min(num_shards, embeddings.sparkSession.sparkContext.defaultParallelism),
        num_shards // _SHARDS_PER_FILE,
    )
    partitioned = (
        select_finite_vectors(embeddings)
        .withColumn("shard", assign_block("vec_id", num_shards))
        .repartition(num_files, "shard")
    )
    shards = map_groups(
        partitioned,
        ["shard"],
        partial(_build_shard, scale=scale),
        "shard int, content binary",
    )
    return ImpactIndex(stored(shards), num_shards, scale)


def search_top_k(index: ImpactIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return each query's top `k` inner products, excluding its own id: `query_id`, `rank`, `vec_id`, `score`.

    Results are exact, with ties broken by the smaller id. Queries are preprocessed as in `build_index`. Raises
    `OverflowError` only if a score that would be returned does not fit in 64 bits.
    """
    top_k = search_in_batches(
        select_finite_vectors(queries).toDF("query_id", "vector"),
        partial(_search_query_batch, index=index, k=k),
    )
    if not top_k.filter(F.col("score").isNull()).isEmpty():
        raise OverflowError(
            "One of the highest scores does not fit into 64 bits. Use a smaller scale."
        )
    return top_k


def index_shard(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Build the segments of an integer matrix, by descending absolute impact, and the residual norms per level.

    Segment i adds `impacts[i]` times query component `dimensions[i]` to the scores of the rows in
    `postings[starts[i]:starts[i + 1]]`. `unread[n]` holds the residual norms after the first `level_ends[n]` segments.
    """
    step = max(-(-int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS), 1)
    quantised = np.sign(vectors) * (np.abs(vectors) // step * step)
    rows, dimensions = np.nonzero(quantised)
    impacts = quantised[rows, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(
        (np.diff(dimensions, prepend=-1) != 0) | (np.diff(impacts, prepend=0) != 0)
    )
    levels = np.unique(np.abs(impacts))[::-1]
    residual_norms = [
        _norm_upper_bounds(vectors),
        *(
            _norm_upper_bounds(vectors - quantised * (np.abs(quantised) >= level))
            for level in levels
        ),
    ]
    return {
        "vectors": _compact(vectors),
        "postings": _compact(rows),
        "starts": np.append(starts, len(rows)),
        "dimensions": dimensions[starts],
        "impacts": impacts[starts],
        "level_ends": np.append(
            0, np.searchsorted(-np.abs(impacts[starts]), -levels, "right")
        ),
        "unread": _compact(np.array(residual_norms)),
    }


def find_candidates(
    shard: dict[str, np.ndarray],
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray | int = INT64_RANGE[0],
) -> tuple[np.ndarray, int]:
    """Return a row-by-query mask of top-`k` candidates that may reach `min_scores`, and the segment count scanned."""
    if len(shard["vectors"]) <= k:
        return np.ones((len(shard["vectors"]), len(queries)), bool), 0
    residual_norms = shard["unread"].astype(np.int64)
    query_norms = _norm_upper_bounds(queries)
    fits_int32 = (
        2 * int(residual_norms[0].max()) * int(query_norms.max()) < 2**31
        and query_norms.max() < 2**31
    )
    query_columns = np.ascontiguousarray(
        queries.T, np.int32 if fits_int32 else np.int64
    )
    scores = np.zeros((len(residual_norms[0]), len(queries)), query_columns.dtype)

    postings = shard["postings"].astype(np.intp)
    starts = shard["starts"].tolist()
    thresholds, num_scanned = None, 0
    for level, end in enumerate(shard["level_ends"].tolist()):
        for segment in range(num_scanned, end):
            contribution = int(shard["impacts"][segment]) * query_columns[
                shard["dimensions"][segment]
            ].astype(np.int64)
            scores[
                postings[starts[segment] : starts[segment + 1]]
            ] += contribution.astype(scores.dtype)
        num_scanned = end
        if level + 1 < len(residual_norms) and np.median(
            residual_norms[level]
        ) > _PRUNING_UNREAD_CUTOFF * np.median(residual_norms[0]):
            continue
        if thresholds is None:
            # The minimum exact score of any k rows is a lower bound on the k-th best score.
            top_rows = np.argpartition(np.ascontiguousarray(scores.T), -k, axis=1)[
                :, -k:
            ]
            thresholds = np.einsum(
                "qkd,qd->qk", shard["vectors"][top_rows].astype(np.int64), queries
            ).min(axis=1)
            thresholds = np.maximum(thresholds, min_scores)
        is_candidate = (
            scores + np.outer(residual_norms[level], query_norms) >= thresholds
        )
        if np.count_nonzero(is_candidate) <= _CANDIDATES_PER_RESULT * k * len(queries):
            break
    return is_candidate, num_scanned


def _search_query_batch(wave: DataFrame, index: ImpactIndex, k: int) -> DataFrame:
    """Return ranked results for one batch of queries. A null score means the value is below the int64 minimum."""
    spark = wave.sparkSession
    top_k = create_small_dataframe(spark, [], f"{_RESULT_SCHEMA}, rank int")
    start_shard = 0
    while start_shard < index.count:
        end_shard = max(
            _GROWTH_FACTOR * start_shard, 2 * spark.sparkContext.defaultParallelism
        )
        shards = index.shards.filter(
            F.col("shard").between(start_shard, end_shard - 1)
        ).select("content")
        with shared_for_now(
            spark,
            wave.join(top_k.filter(F.col("rank") == k), "query_id", "left").toArrow(),
        ) as queries:
            matches = map_batches(
                shards,
                partial(_search_shards, queries=queries, scale=index.scale, k=k),
                _RESULT_SCHEMA,
            )
            top_k = stored(
                top_k_per_query(
                    matches.unionByName(top_k.drop("rank")),
                    F.desc_nulls_last("score"),
                    k,
                )
            )
        start_shard = end_shard
    return top_k


def _quantise(vectors: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors quantised to int64, with large-norm rows zeroed out, and a mask of those rows."""
    with np.errstate(over="ignore"):
        quantised = np.floor(vectors * scale)
        is_large = np.linalg.norm(quantised, axis=1) >= _LARGE_NORM
    return np.where(is_large[:, None], 0, quantised).astype(np.int64), is_large


def _build_shard(rows: pa.Table, scale: float) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["vector"])
    quantised, is_large = _quantise(vectors, scale)
    postings = index_shard(quantised[~is_large])
    content = pack_arrays(
        ids=ids[~is_large],
        large_ids=ids[is_large],
        large_vectors=vectors[is_large],
        **postings,
    )
    return pa.table({"shard": rows["shard"][:1], "content": [content]})


def _search_shards(
    batches: Batches, queries: Broadcast, scale: float, k: int
) -> Batches:
    def iter_matches() -> Iterator[tuple]:
        for content in (content for batch in batches for content in batch["content"]):
            shard = unpack_arrays(content.as_py())
            shard["large_vectors"] = quantize(shard["large_vectors"], scale)
            for start in range(0, queries.value.num_rows, QUERY_BLOCK_ROWS):
                yield from _rescore_candidates(
                    shard, queries.value.slice(start, QUERY_BLOCK_ROWS), scale, k
                )

    return to_record_batches(
        iter_matches(),
        pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())),
    )


def _rescore_candidates(
    shard: dict[str, np.ndarray], queries: pa.Table, scale: float, k: int
) -> Iterator[tuple]:
    """Yield each query's top `k` matches in a shard that outrank its current k-th result (`score`, `vec_id`)."""
    num_dims = shard["vectors"].shape[1]
    vectors = to_matrix(queries["vector"], num_dims)[:, :num_dims]
    quantised, is_large = _quantise(vectors, scale)
    # Search for k + 1 results, since one of them may be a self-match.
    is_candidate, _ = find_candidates(
        shard, quantised, k + 1, queries["score"].fill_null(INT64_RANGE[0]).to_numpy()
    )
    is_candidate = np.ascontiguousarray((is_candidate | is_large).T)
    kth_results = zip(
        *(queries[name].to_pylist() for name in ("query_id", "score", "vec_id")),
        strict=True,
    )
    for row, (query_id, kth_score, kth_id) in enumerate(kth_results):
        query = quantize(vectors[row], scale) if is_large[row] else quantised[row]
        ids = shard["ids"][is_candidate[row]]
        scores = shard["vectors"][is_candidate[row]] @ query
        if shard["large_ids"].size:
            ids = np.append(ids, shard["large_ids"])
            scores = np.append(scores, shard["large_vectors"] @ query)
        is_eligible = ids != query_id
        if kth_score is not None:
            is_eligible &= (scores > kth_score) | (
                (scores == kth_score) & (ids < kth_id)
            )
        id_order = np.flatnonzero(is_eligible)[ids[is_eligible].argsort()]
        top_indices = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        for vec_id, score in zip(
            ids[top_indices].tolist(), scores[top_indices].tolist(), strict=True
        ):
            if score > INT64_RANGE[-1]:
                raise OverflowError(
                    f"The score of {query_id} and {vec_id} does not fit into 64 bits."
                )
            yield query_id, vec_id, score if score in INT64_RANGE else None


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on each row's L2 norm. The bound is zero only for an all-zero row."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    roots = np.sqrt(squared_norms).astype(np.int64)
    return roots + (roots * roots < squared_norms)


def _compact(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1))
