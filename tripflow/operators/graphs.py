"""Graph algorithms implemented as iterative joins and aggregations.

A graph is a DataFrame of `src`, `dst` and, where needed, `weight`, with one row per pair. Each loop
materializes its state to shared storage, so query plans stay short and a lost executor costs only one pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.scratch import materialize

_STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, normalized to sum to 1.

    The random walk follows an edge in proportion to its weight, or teleports to any node; from a dangling node it
    always teleports. Scores are proportional to the solution of x = 1 + damping * inflow(x). If
    x - damping * inflow(x) varies by a factor of at most 1 + `tolerance` between nodes, every score is within
    that relative error.
    """
    probability = (
        damping * F.col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    )
    # Add zero-probability self-loops so that nodes without incoming edges are not dropped.
    loops = _nodes(edges).select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("chance"),
    )
    transitions = materialize(
        edges.select("src", "dst", probability.alias("chance")).unionByName(loops)
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        previous_score = F.max(F.when(F.col("src") == F.col("dst"), F.col("score")))
        inflow = F.sum(F.col("chance") * F.col("score"))
        return (
            transitions.join(scores.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(
                (1 + inflow).alias("score"), (previous_score - inflow).alias("surplus")
            )
        )

    scores = _nodes(transitions).withColumn("score", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = update_scores(scores)
        scores = materialize(scores)
        summary = scores.agg(
            F.min("surplus"), F.max("surplus"), F.avg("surplus"), F.sum("score")
        )
        min_surplus, max_surplus, mean_surplus, total_score = summary.first()
        if total_score is None or max_surplus <= min_surplus * (1 + tolerance):
            return scores.select(
                "node",
                (F.col("score") / F.lit(total_score).cast("double")).alias("score"),
            )
        # Rescale to converge faster: dangling nodes leak score, which plain iteration recovers only slowly.
        scores = scores.withColumn("score", F.col("score") / mean_surplus)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the weighted shortest-path `distance` from the nearest `node` in `sources` to each reachable node."""
    edges = materialize(edges)
    distances = materialize(
        sources.select(
            "node", F.lit(0.0).alias("distance"), F.lit(True).alias("improved")
        )
    )
    while not distances.filter("improved").isEmpty():
        candidates = (
            distances.filter("improved")
            .join(edges, F.col("node") == F.col("src"))
            .select(
                F.col("dst").alias("node"),
                (F.col("distance") + F.col("weight")).alias("offer"),
            )
        )
        current, new = F.min("distance"), F.min("offer")
        distances = materialize(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.least(current, new).alias("distance"),
                (current.isNull() | (new < current)).alias("improved"),
            )
        )
    return distances.select("node", "distance")


def pointer_components(pointers: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected `component`, given one `next` pointer per node.

    All paths in a component end in the same cycle. Each pass of pointer jumping doubles the path length and
    tracks the smallest node visited, so a chain of n nodes needs log2(n) passes.
    """
    paths = materialize(
        pointers.select("node", "next", F.col("node").alias("smallest"))
    )

    def jump_pointers(state: DataFrame, min_node: Column) -> DataFrame:
        successors = state.select("node", "next", "smallest").toDF(
            "next", "after", "smallest_after"
        )
        return state.join(successors, "next").select(
            "node", F.col("after").alias("next"), min_node.alias("smallest")
        )

    for _ in range(paths.count().bit_length()):
        paths = materialize(jump_pointers(paths, F.least("smallest", "smallest_after")))
    # Every pointer now targets a node on the cycle, and that node's own path covers the whole cycle.
    cycles = jump_pointers(paths, F.col("smallest_after"))
    components = cycles.groupBy("smallest").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return cycles.join(components, "smallest").select("node", "component", "size")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
