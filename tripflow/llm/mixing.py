"""Mix sources to target weights, filling each source's budget with a subset sum of whole documents.

Each source is first repeated for as many full passes as its target allows. The remaining budget is fitted to the
histogram of exact document sizes. Most of it is allocated proportionally, so that short and long documents are
equally likely to be sampled, and the rest by a bounded knapsack whose window grows while a better fit is possible.
A seeded hash then samples the required number of documents of each size. Only the cutoff hash is needed to test
each row independently, so no text is copied or shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import join_decisions, numbered, unwrap_rows
from tripflow.llm.tasks import map_groups, stored, stores_result
from tripflow.operators.joins import join_null_safe, join_salted
from tripflow.operators.scans import with_running_aggregates

MAX_REPEATS = 3
SEED = 17
# Initial and maximum knapsack window, in tokens. The solver uses about 8 bytes of memory per token.
KNAPSACK_TOKENS = 1 << 16
MAX_KNAPSACK_TOKENS = 1 << 26
# Maximum number of cutoffs (one per source and size) to broadcast. Larger tables use a shuffle join.
BROADCAST_CUTOFFS = 1_000_000

_QUOTA_SCHEMA = "source string, size long, count long, source_size long, target double, passes long, quota long"


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = documents.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], {"rank": (F.sum, F.lit(1).cast("long"))}
    )
    weight = F.array(*(F.lit(float(value)) for value in cycle))[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Annotate each row with its `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    The budget is `share` times the total size, split across sources by weight. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed to the other sources. Null is treated as
    a separate source, and sources without a positive weight get no budget. A null or negative size counts as 0,
    and such rows are included only in full passes over their source. Duplicate rows are separate documents.
    Long documents are never truncated: each is included or excluded, whichever brings its source closer to the target.

    Sampling depends on the seed and the ids, not on partitioning, and rows with the same id, source and size are
    interchangeable. Other columns pass through regardless of their names, and empty input produces empty output.
    The documents are scanned twice, so `size` must be deterministic.
    """
    source = F.col("source").cast("string")
    size = F.greatest(size.cast("long"), F.lit(0))
    # Encode the null source as a non-null join key, so the cutoffs can use a plain equi-join.
    keys = {
        "source": source,
        "name": _null_safe_source_key(source),
        "size": size,
        "draw": F.xxhash64("doc_id", F.lit(seed)),
    }
    rows = documents.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )
    cutoffs = _compute_sampling_cutoffs(rows, weights, share, max_repeats, seed)
    num_cutoffs, has_ties = cutoffs.agg(F.count("*"), F.count("tied_quota") > 0).first()
    if num_cutoffs <= BROADCAST_CUTOFFS:
        rows = rows.join(F.broadcast(cutoffs), ["name", "size"])
    else:
        rows = join_salted(rows, cutoffs, ["name", "size"], sizes=cutoffs)

    flagged = rows.withColumn(
        "is_drawn", (F.col("draw") <= F.col("last_draw")).eqNullSafe(True)
    )
    if has_ties:
        is_tied = (
            F.col("draw").eqNullSafe(F.col("last_draw"))
            & F.col("tied_quota").isNotNull()
        )
        flagged = flagged.filter(~is_tied).unionByName(
            _break_ties(rows.filter(is_tied))
        )
    copies = F.col("passes") + F.col("is_drawn").cast("long")
    return unwrap_rows(
        flagged,
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        copies=copies,
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as `plan_mix` specifies."""
    wrapped = documents.select(
        F.struct("*").alias("row"), "doc_id", "source", size.alias("size")
    )
    plan = plan_mix(wrapped, weights, F.col("size"), share, max_repeats, seed)
    return unwrap_rows(
        plan.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the number of documents of each size, at most `counts`, whose total size is closest to `budget`.

    Every total is a multiple of the sizes' GCD, so reaching the nearest multiple is optimal. Until then, the
    knapsack window doubles, up to the full budget. Doubling stops at `MAX_KNAPSACK_TOKENS` to limit memory use,
    in which case the error is still at most half the size of the longest document.
    """
    quotas = np.zeros(len(sizes), np.int64)
    order = rng.permutation(np.flatnonzero((sizes > 0) & (sizes < 2 * budget)))
    sizes, counts = sizes[order], counts[order]
    target = min(budget, int(sizes @ counts))
    gcd = int(np.gcd.reduce(sizes)) or 1
    window = max(KNAPSACK_TOKENS, int(sizes.max(initial=0)))
    while True:
        allocation = _allocate_proportionally(sizes, counts, max(target - window, 0))
        allocation += closest_subset_sum(
            sizes, counts - allocation, target - int(allocation @ sizes)
        )
        if 2 * abs(target - int(allocation @ sizes)) <= gcd or window >= min(
            target, MAX_KNAPSACK_TOKENS
        ):
            quotas[order] = allocation
            return quotas
        window = min(2 * window, MAX_KNAPSACK_TOKENS)


def closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, target: int
) -> np.ndarray:
    """Solve a bounded knapsack: return item counts, at most `counts`, whose positive sizes sum closest to `target`.

    Binary splitting turns each count into bundles of 1, 2, 4 and so on, which can form any number up to that count.
    The DP table records which bundle first reached each sum, for backtracking. Ties go to the lower sum.
    """
    if sizes @ counts <= target:
        return counts
    limit = target + min(target, int(sizes.max()))
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    bundles = []
    reachable[0] = True
    for item, size in enumerate(sizes.tolist()):
        remaining = min(int(counts[item]), limit // size)
        bundle_count = 1
        while remaining and not reachable[target]:
            bundle_count = min(bundle_count, remaining)
            step = bundle_count * size
            newly_reachable = reachable[:-step] & ~reachable[step:]
            backpointers[step:][newly_reachable] = len(bundles)
            reachable[step:] |= newly_reachable
            bundles.append((item, bundle_count))
            remaining = remaining - bundle_count
            bundle_count = 2 * bundle_count
    undershoot = int(reachable[target::-1].argmax())
    overshoot = int(reachable[target:].argmax())
    total = (
        target + overshoot
        if reachable[target + overshoot] and overshoot < undershoot
        else target - undershoot
    )
    allocation = np.zeros(len(sizes), np.int64)
    while total:
        item, bundle_count = bundles[backpointers[total]]
        allocation[item] += bundle_count
        total -= bundle_count * sizes[item]
    return allocation


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of each count, carrying remainders forward so the shortfall is under one document."""
    allocation = np.zeros(len(sizes), np.int64)
    total_size = int(sizes @ counts)
    remainder = 0
    for item, (size, count) in enumerate(
        zip(sizes.tolist(), counts.tolist(), strict=True)
    ):
        remainder += size * count * budget
        allocation[item] = min(count, remainder // (size * total_size))
        remainder -= int(allocation[item]) * size * total_size
    return allocation


@stores_result
def _compute_sampling_cutoffs(
    rows: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Compute the row `count`, number of full `passes` and cutoff hash `last_draw`, if any, per source and size.

    Rows with a hash up to the cutoff get one extra copy. If only some of the rows tied at the cutoff are sampled,
    `tied_quota` gives how many.
    """
    hash_counts = stored(
        rows.groupBy("source", "size", "draw").agg(F.count("*").alias("alike"))
    )
    counts = stored(
        hash_counts.groupBy("source", "size").agg(F.sum("alike").alias("count"))
    )
    # A task loads one source's distinct sizes, of which there are at most sqrt(2 * source_size).
    counts_with_targets = join_null_safe(
        counts, _compute_source_targets(counts, weights, share, max_repeats), ["source"]
    )
    quotas = stored(
        map_groups(
            counts_with_targets,
            ["source"],
            partial(_compute_quotas, seed=seed),
            _QUOTA_SCHEMA,
        )
    )

    # Avoid a skewed join by unioning each quota in as an extra row that sorts before its group's hashes.
    forward_fills = {
        name: (F.max, name) for name in ("count", "source_size", "target", "passes")
    }
    aggregates = forward_fills | {
        "spare": (F.sum, F.coalesce("quota", -F.col("alike")))
    }
    quota_after = F.col("spare")
    quota_before = F.col("spare") + F.col("alike")
    return (
        with_running_aggregates(
            hash_counts.unionByName(quotas, allowMissingColumns=True),
            ["source", "size"],
            ["draw"],
            aggregates,
        )
        .filter((quota_after <= 0) & (quota_before.isNull() | (quota_before > 0)))
        .withColumns(
            {
                "name": _null_safe_source_key(F.col("source")),
                "tied_quota": F.when(quota_after < 0, quota_before),
            }
        )
        .select(
            "name",
            "size",
            *forward_fills,
            F.col("draw").alias("last_draw"),
            "tied_quota",
        )
    )


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Sample `tied_quota` of the rows at each cutoff by row number, since rows with the same id share a hash."""
    rows = numbered(tied_rows)
    projected = rows.select("row_id", "row.name", "row.size", "row.tied_quota")
    ranked = with_running_aggregates(
        projected,
        ["name", "size"],
        ["row_id"],
        {"rank": (F.sum, F.lit(1).cast("long"))},
    )
    decisions = ranked.select(
        "row_id", (F.col("rank") <= F.col("tied_quota")).alias("decision")
    )
    return unwrap_rows(join_decisions(rows, decisions), is_drawn=F.col("decision"))


def _null_safe_source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target, using iterative water-filling to find the target per unit of weight."""
    valid_weights = weights.withColumn("source", F.col("source").cast("string")).filter(
        F.col("weight").between(0, 1e300)
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = stored(
        join_null_safe(totals, source_weights, ["source"], "left").fillna({"weight": 0})
    )

    max_target = F.col("source_size") * max_repeats
    target_per_weight = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * target_per_weight
        remaining_budget = F.sum(
            F.col("source_size") * share - F.when(is_capped, max_target).otherwise(0)
        )
        budget, uncapped_weight = sources.agg(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if not uncapped_weight or budget / uncapped_weight <= target_per_weight * (
            1 + 1e-14
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(max_target, F.col("weight") * target_per_weight).alias(
                    "target"
                ),
            )
        target_per_weight = budget / uncapped_weight


def _compute_quotas(counts: pa.Table, seed: int) -> pa.Table:
    """Compute one source's number of full `passes` and, per size, the `quota` of documents that get an extra copy."""
    counts = counts.sort_by("size")
    source_size = counts["source_size"][0].as_py()
    target = counts["target"][0].as_py()
    passes, budget = divmod(round(target), source_size) if source_size else (0, 0)
    quota = fit_budget(
        counts["size"].to_numpy(),
        counts["count"].to_numpy(),
        budget,
        np.random.default_rng(seed),
    )
    result = counts.select(["source", "size", "count", "source_size", "target"])
    return result.append_column(
        "passes", pa.array(np.full(len(quota), passes))
    ).append_column("quota", pa.array(quota))
