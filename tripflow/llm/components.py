"""Connected components, computed in memory within a task or distributed over an edge table of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import stored, stores_result
from tripflow.operators.joins import join_salted


def star_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


@stores_result
def component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`, given edges from `high` to a smaller `low`.

    Root nodes have no output row. In each iteration, a node selects its smallest neighbour as its parent and is
    relinked to its grandparent, while its other edges move to the parents of their endpoints. The edge count never
    grows, and path lengths halve. Edges of a large component converge on one endpoint, so that join key is salted.
    """
    links = stored(links.select("high", "low").distinct())
    while True:
        parents = stored(
            links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        links_with_parents = links.join(parents.toDF("high", "parent"), "high")
        links_with_parents = join_salted(
            links_with_parents,
            parents.toDF("low", "above"),
            ["low"],
            links.groupBy("low").count(),
            "left",
        )
        is_parent_link = F.col("low") == F.col("parent")
        src = F.when(is_parent_link, F.col("high")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "low")
        links = stored(
            links_with_parents.filter(src != dst)
            .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
            .agg(F.bool_and(is_parent_link & F.col("above").isNull()).alias("settled"))
        )
        if links.filter(~F.col("settled")).isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
