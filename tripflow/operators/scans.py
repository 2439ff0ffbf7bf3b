"""Ordered window operations for arbitrarily large groups.

A standard window sends an entire group to one task. This module splits each group into ordered blocks and
uses each block as its own window partition. Context from the rest of the group is supplied either as an
aggregate of all preceding blocks or by replicating the rows near block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.scratch import materialize

# An aggregate that may be applied to its own partial results, such as `F.sum`, `F.min` or `F.max`.
AggregateFn = Callable[[str], Column]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, tuple[AggregateFn, Column | str]],
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key. `aggs` maps each output column name to an aggregate function and its input.

    A task holds one block of rows, or one row per block of a key. Rows that tie on `order_by` share a block, so
    pre-aggregate them to one row. By default, blocks are roughly equal range partitions, found by sampling.
    To avoid that shuffle, pass a `block` expression that is non-decreasing in `order_by` and bounds the block
    size; `rows` is then read twice.
    """
    if block is None:
        rows = materialize(
            rows.repartitionByRange(*keys, *order_by).withColumn(
                "_block", F.spark_partition_id()
            )
        )
        block = F.col("_block")
    inputs = {
        name: F.col(value) if isinstance(value, str) else value
        for name, (_, value) in aggs.items()
    }
    with_blocks = rows.withColumns({"_block": block, **inputs})

    summaries = with_blocks.groupBy(*keys, "_block").agg(
        *(fn(name).alias(name) for name, (fn, _) in aggs.items())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = summaries.withColumns(
        {name: fn(name).over(preceding_blocks) for name, (fn, _) in aggs.items()}
    )

    # Prepend the preceding blocks' aggregate as a carry row, which avoids a join and handles null keys too.
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_blocks.withColumn("_is_carry", F.lit(False))
        .unionByName(
            carry_rows.withColumn("_is_carry", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {name: fn(name).over(running_window) for name, (fn, _) in aggs.items()}
        )
        .filter(~F.col("_is_carry"))
        .drop("_block", "_is_carry")
    )


def assign_overlapping_blocks(
    rows: DataFrame, time_col: str, block_seconds: int, back: int, ahead: int
) -> DataFrame:
    """Assign rows to overlapping time blocks with `back` seconds of lookback and `ahead` seconds of lookahead.

    `time_col` is in seconds. Adds `block` and `is_home`. Rows near a boundary are replicated to the adjacent
    block with `is_home` set to false; partition the window by `block`, then filter on `is_home`.
    """
    if max(back, ahead) > block_seconds:
        raise ValueError("A row cannot look further than one block.")

    def get_block(offset: int) -> Column:
        return F.floor((F.col(time_col) + offset) / block_seconds)

    replicated = rows.withColumn(
        "block", F.explode(F.sequence(get_block(-ahead), get_block(back)))
    )
    return replicated.withColumn("is_home", F.col("block") == get_block(0))
