"""Weighted k-means initialized from an existing cluster assignment.

MLlib ignores weights when choosing its initial centroids, which wastes whole clusters on a few outliers.
Starting from a reasonable assignment instead guarantees a result at least as compact as that assignment.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.sources.scratch import cached


def kmeans(
    points: DataFrame, initial_cluster: Column, k: int, tolerance: float
) -> list[list[float]]:
    """Cluster rows with a `point` array and a `weight`, and return the centroids (an empty list for empty input).

    `initial_cluster` gives each row's initial assignment. Each iteration is one aggregation that returns a row
    per cluster, and the loop stops when no centroid moves by more than `tolerance`. While there are fewer than
    `k` clusters, the point with the largest weighted squared error seeds a new one.
    """
    with cached(points):
        first_row = points.first()
        if first_row is None:
            return []
        point, weight = F.col("point"), F.col("weight")
        axes = range(len(first_row.point))
        weighted_mean = F.array(
            *(F.sum(point[axis] * weight) / F.sum(weight) for axis in axes)
        )
        max_error = F.max(F.struct(F.col("gap") * weight, point))

        centroids = sorted(
            row.mean
            for row in points.groupBy(initial_cluster)
            .agg(weighted_mean.alias("mean"))
            .collect()
        )
        while True:
            assigned = points.select(
                "*", F.inline(F.array(nearest_centroid(point, centroids)))
            )
            clusters = (
                assigned.groupBy("cluster")
                .agg(weighted_mean.alias("mean"), max_error.alias("worst"))
                .collect()
            )
            loss, outlier = max(row.worst for row in clusters)
            needs_cluster = len(clusters) < k and loss > tolerance**2
            if not needs_cluster and all(
                math.dist(row.mean, centroids[row.cluster]) <= tolerance
                for row in clusters
            ):
                return centroids
            centroids = sorted(row.mean for row in clusters) + (
                [outlier] if needs_cluster else []
            )


def nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    """Return a struct with the squared distance to the nearest centroid (`gap`) and its index (`cluster`)."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        squares = F.zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        return F.struct(
            F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x).alias("gap"),
            index.alias("cluster"),
        )

    return F.array_min(
        F.transform(F.lit(centroids).cast("array<array<double>>"), score_centroid)
    )
