"""Louvain community detection (Blondel et al., 2008) with parallel node moves."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.scratch import materialize

# A move must raise modularity by more than this, so that floating-point error never counts as an improvement.
_MIN_GAIN = 1e-12


def refine_communities(edges: DataFrame, initial_assignments: DataFrame) -> DataFrame:
    """Refine `node`-to-`community` assignments until no node move or community merge increases modularity.

    `edges` has `src`, `dst` and `weight` and is treated as undirected. Each iteration moves individual nodes, then
    whole communities, and repeats until no communities merge. Modularity never falls below its initial value.
    """
    adjacency = _to_undirected(edges)
    assignments = initial_assignments
    while True:
        assignments = _move_nodes(adjacency, assignments)
        community_edges = materialize(
            adjacency.join(assignments.toDF("src", "src_community"), "src")
            .join(assignments.toDF("dst", "dst_community"), "dst")
            .groupBy(
                F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
            )
            .agg(F.sum("weight").alias("weight"))
        )
        singletons = community_edges.select(
            F.col("src").alias("node"), F.col("src").alias("community")
        ).distinct()
        merged = _move_nodes(community_edges, singletons).toDF("community", "merged")
        if merged.filter("community != merged").isEmpty():
            return assignments
        assignments = assignments.join(merged, "community").select(
            "node", F.col("merged").alias("community")
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    symmetric_edges = edges.select(F.inline(both_directions), "weight")
    return materialize(
        symmetric_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(edges: DataFrame, initial_assignments: DataFrame) -> DataFrame:
    """Move nodes to their best neighbouring community until modularity stops increasing.

    Moves that each increase modularity can decrease it when applied together. An iteration with no improvement
    is rolled back, and the next one moves half as many nodes. The node with the highest gain always moves, and
    that move alone is guaranteed to improve modularity, so the loop ends with no improving moves left.
    """
    total = edges.agg(F.sum("weight")).first()[0]
    if not total:
        return initial_assignments.select("node", "community")
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = materialize(
        initial_assignments.join(degrees, "node").select("node", "community", "degree")
    )

    best_state = None
    best_modularity = -math.inf
    one_in = 1
    for iteration in count():
        state = materialize(_find_best_moves(edges, assignments, total))
        max_gain_node = F.max_by(
            "node", F.when(F.isnotnull("better"), F.struct("gain", "node"))
        )
        modularity, num_moves, top_node = state.agg(
            F.sum("fit") / total, F.count("better"), max_gain_node
        ).first()
        if modularity > best_modularity:
            best_state = state
            best_modularity = modularity
            num_pending_moves = num_moves
            forced_node = top_node
            one_in = max(one_in // 2, 1)
        elif one_in > num_pending_moves:
            raise ArithmeticError("The best single move did not raise the modularity.")
        else:
            one_in *= 2
        if not num_pending_moves:
            return best_state.select("node", "community")
        is_sampled = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(one_in)) == 0
        should_move = (F.col("node") == forced_node) | (
            is_sampled & (one_in <= num_pending_moves)
        )
        new_community = F.coalesce(F.when(should_move, F.col("better")), "community")
        assignments = best_state.select(
            "node", new_community.alias("community"), "degree"
        )


def _find_best_moves(edges: DataFrame, assignments: DataFrame, total: int) -> DataFrame:
    """Return each node's `fit` (sums to modularity * `total`) and its `better` community, if any, with the `gain`."""
    volumes = assignments.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    neighbours = assignments.select(
        F.col("node").alias("dst"), F.col("community").alias("option")
    )
    own = assignments.select(
        F.col("node").alias("src"),
        F.col("community").alias("option"),
        F.lit(0).alias("weight"),
    )
    self_loop_weight = F.when(F.col("src") == F.col("dst"), F.col("weight"))
    candidate_weights = (
        edges.join(neighbours, "dst")
        .unionByName(own, allowMissingColumns=True)
        .groupBy(F.col("src").alias("node"), "option")
        .agg(F.sum("weight").alias("weight"), F.sum(self_loop_weight).alias("loop"))
    )
    is_own = F.col("option") == F.col("community")
    degree_fraction = F.col("degree") / total
    fit = F.col("weight") - degree_fraction * F.col("volume")
    # Exclude the node's self-loop and its own volume, since they contribute equally in any community.
    score = F.when(
        is_own, fit - F.zeroifnull("loop") + degree_fraction * F.col("degree")
    ).otherwise(fit)
    best_community = F.max_by("option", F.struct(score, is_own, "option"))
    gain = 2 * (F.max(score) - F.max(F.when(is_own, score))) / total
    return (
        candidate_weights.join(assignments, "node")
        .join(volumes, "option")
        .groupBy("node", "community", "degree")
        .agg(
            F.sum(F.when(is_own, fit)).alias("fit"),
            best_community.alias("choice"),
            gain.alias("gain"),
        )
        .withColumn("better", F.when(F.col("gain") > _MIN_GAIN, F.col("choice")))
        .drop("choice")
    )
