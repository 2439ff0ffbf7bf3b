"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` collects all distinct values of a group in one task. This module instead uses a histogram
to locate the bucket containing each target rank, refines the histogram while any such bucket is too large, and
sorts only the remaining values.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import join_null_safe
from tripflow.sources.scratch import materialize

# Maps a group's size to a 1-based rank among its values in ascending order.
RankFn = Callable[[Column], Column]

# Maximum number of distinct values to sort in a single task.
MAX_SORTED_VALUES = 1_000_000
# Buckets per power of two at each histogram level. The finest buckets hold at most a few thousand doubles.
_RESOLUTIONS = (2**7, 2**19, 2**31, 2**43)


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, RankFn]
) -> DataFrame:
    """Return one row per key with its `size` and the value at each of `ranks`. Nulls are ignored."""
    counts = materialize(
        rows.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    # Each group starts as a single bucket with no preceding values. The first histogram fills in its size.
    candidates = counts.withColumns(
        {"_block": F.lit(0), "_before": F.lit(0), "size": F.lit(None).cast("bigint")}
    )
    for resolution in _RESOLUTIONS:
        bucketed = candidates.withColumn(
            "_part", _magnitude_block(value_col, resolution)
        )
        rank_buckets = materialize(_find_rank_buckets(bucketed, keys, ranks.values()))
        candidates = join_null_safe(
            bucketed.select(*counts.columns, "_part"), rank_buckets, [*keys, "_part"]
        )
        candidates = candidates.withColumnRenamed("_part", "_block")
        if rank_buckets.filter(F.col("_values") > MAX_SORTED_VALUES).isEmpty():
            break
    return (
        _add_preceding_counts(candidates, keys, value_col)
        .groupBy(*keys, "size")
        .agg(
            *(
                F.max(F.when(_contains_rank(rank), F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its `size` and the linearly interpolated value at each of `quantiles`."""

    def get_position(quantile: float, size: Column) -> Column:
        return quantile * (size - 1)

    def get_rank(
        round_fn: Callable[[Column], Column], quantile: float, size: Column
    ) -> Column:
        return round_fn(get_position(quantile, size)) + 1

    def interpolate(name: str, quantile: float) -> Column:
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        fraction = get_position(quantile, F.col("size")) % 1
        return (
            F.when(low == high, low)
            .otherwise(low + fraction * (high - low))
            .alias(name)
        )

    ranks = {
        f"{name}_{side}": partial(get_rank, round_fn, quantile)
        for name, quantile in quantiles.items()
        for side, round_fn in (("low", F.floor), ("high", F.ceil))
    }
    bounds = values_at_ranks(rows, keys, value_col, ranks)
    return bounds.select(
        *keys,
        "size",
        *(interpolate(name, quantile) for name, quantile in quantiles.items()),
    )


def medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key with its `size` and exact `median`."""
    return percentiles(rows, keys, value_col, {"median": 0.5})


def _magnitude_block(value_col: str, resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing over doubles of any sign and magnitude."""
    min_exponent = -1075
    unsigned_index = F.floor((F.log2(F.abs(value_col)) - min_exponent) * resolution)
    return F.zeroifnull(F.signum(value_col) * unsigned_index)


def _find_rank_buckets(
    bucketed: DataFrame, keys: Sequence[str], ranks: Iterable[RankFn]
) -> DataFrame:
    """Return the sub-buckets that contain a target rank, each with its distinct value count in `_values`."""
    histogram = bucketed.groupBy(*keys, "_block", "_before", "size", "_part").agg(
        F.sum("_count").alias("_count"), F.count("*").alias("_values")
    )
    parent_count = F.sum("_count").over(Window.partitionBy(*keys, "_block"))
    return (
        _add_preceding_counts(histogram, keys, "_part")
        .withColumn("size", F.coalesce("size", parent_count))
        .filter(F.lit(True).isin(*(_contains_rank(rank) for rank in ranks)))
        .select(*keys, "_part", "_before", "size", "_values")
    )


def _add_preceding_counts(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Update `_before` from the count of values preceding a row's bucket to the count preceding the row itself."""
    running_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return rows.withColumn(
        "_before", F.col("_before") + running_count - F.col("_count")
    )


def _contains_rank(rank: RankFn) -> Column:
    return rank(F.col("size")).between(
        F.col("_before") + 1, F.col("_before") + F.col("_count")
    )
