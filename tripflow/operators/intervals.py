"""Overlap detection and peak concurrency for time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.times import DAY, MINUTE, time_bucket
from tripflow.operators.joins import join_salted
from tripflow.sources.scratch import materialize

# Multi-level grid for the range join: the finest cells span 1,024 seconds, and each level is 32 times wider.
_FINEST_CELL_BITS = 10
_BITS_PER_LEVEL = 5
_CELLS_PER_INTERVAL = 8


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Find pairs of overlapping intervals that have the same key and different labels.

    `intervals` has `start` and `end` columns in whole seconds. The result has the keys, `<label_col>_a` and
    `<label_col>_b` (with a < b), and the pair's maximum `overlap_seconds`.

    When two intervals overlap, one starts inside the other. Each interval is assigned a grid level based on
    its length and joined only to the starts in the few cells it covers, so replication is bounded however
    long it is. Starts are bucketed by label, and buckets with the interval's own label are filtered out
    before being exploded. The cost therefore scales with the number of actual overlaps.
    """
    duration = F.col("end") - F.col("start")
    min_width = 2.0**_FINEST_CELL_BITS
    grid_level = F.ceil(
        (F.log2(duration / _CELLS_PER_INTERVAL) - _FINEST_CELL_BITS) / _BITS_PER_LEVEL
    )
    # Keep the longest interval per label and start, as it overlaps most. This caps a bucket at one per second.
    buckets = materialize(
        intervals.filter(duration > 0)
        .groupBy(*keys, label_col, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(
            *keys,
            F.col(label_col).alias("other"),
            (F.floor(F.col("start") / min_width) * min_width).alias("first"),
        )
        .agg(F.collect_list(F.struct("start", "end")).alias("starts"))
    )

    def to_cell(seconds: Column) -> Column:
        return F.floor(seconds / F.col("width"))

    gridded = buckets.select(
        *keys, F.col("other").alias(label_col), F.inline("starts")
    ).withColumn(
        "width",
        min_width * F.pow(2, _BITS_PER_LEVEL * F.greatest(grid_level, F.lit(0))),
    )
    span_cells = gridded.withColumn(
        "cell",
        F.explode(F.sequence(to_cell(F.col("start")), to_cell(F.col("end") - 1))),
    )
    # Replicate starts to coarser grid levels only for keys that have long intervals.
    coarse_widths = (
        gridded.filter(F.col("width") > min_width)
        .groupBy(*keys)
        .agg(F.collect_set("width").alias("widths"))
    )
    widths = F.array_append(F.coalesce("widths", F.array()), min_width)
    start_cells = (
        join_salted(buckets, materialize(coarse_widths), keys, how="left")
        .select(*keys, "other", "first", "starts", F.explode(widths).alias("width"))
        .withColumn("cell", to_cell(F.col("first")))
    )

    left, right = F.col(label_col), F.col("other")
    return (
        join_salted(span_cells, start_cells, [*keys, "width", "cell"], both_sides=True)
        .filter(left != right)
        .withColumn("inner", F.explode("starts"))
        .filter(F.col("inner.start").between(F.col("start"), F.col("end") - 1))
        .groupBy(
            *keys,
            F.least(left, right).alias(f"{label_col}_a"),
            F.greatest(left, right).alias(f"{label_col}_b"),
        )
        .agg(
            F.max(F.least("end", "inner.end") - F.col("inner.start")).alias(
                "overlap_seconds"
            )
        )
    )


def daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the peak concurrency and when it is first reached, for each UTC day on which an interval starts.

    Each time bucket is summarized by its net change and its peak relative to its starting level. These
    summaries can be combined in time order, so timestamps roll up to minutes and minutes to days in parallel,
    leaving only one row per day for the final running sum. The result has `peak` and `peak_at`.
    """
    events = F.array(
        F.struct(F.col(start_col).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("change")),
    )
    summaries = (
        intervals.select(F.inline(events))
        .groupBy("at")
        .agg(F.sum("change").alias("net"), F.max("change").alias("_highest_change"))
        .select(
            "at",
            "net",
            F.when(F.col("_highest_change") > 0, F.col("net")).alias("peak"),
        )
        .withColumn("peak_at", F.col("at"))
    )
    for bucket_seconds in (MINUTE, DAY):
        summaries = _roll_up_buckets(summaries, bucket_seconds)
    return (
        _add_running_offset(summaries, Window.orderBy("at"))
        .dropna(subset="peak")
        .select("peak", "peak_at")
    )


def _add_running_offset(summaries: DataFrame, window: WindowSpec) -> DataFrame:
    return summaries.withColumn(
        "peak", F.col("peak") + F.sum("net").over(window) - F.col("net")
    )


def _roll_up_buckets(summaries: DataFrame, bucket_seconds: int) -> DataFrame:
    bucketed = summaries.withColumn("_slot", time_bucket("at", bucket_seconds))
    with_offsets = _add_running_offset(
        bucketed, Window.partitionBy("_slot").orderBy("at")
    )
    highest_then_earliest = F.struct("peak", -F.unix_micros("peak_at"))
    return with_offsets.groupBy("_slot").agg(
        F.min("at").alias("at"),
        F.sum("net").alias("net"),
        F.max("peak").alias("peak"),
        F.max_by("peak_at", highest_then_earliest).alias("peak_at"),
    )
