"""Gap-based sessionization of time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import MICROS_PER_SECOND, time_bucket


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals into sessions, splitting after more than `gap_seconds` with no active interval.

    The result has the keys, `start_col`, `end_col` and the summed `sum_cols`, so sessions can be merged again
    with later intervals. Intervals that start in the same `gap_seconds` bucket always share a session. They are
    pre-aggregated before the shuffle, leaving at most one row per key and bucket, even for hot keys.
    """
    aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(c).alias(c) for c in sum_cols),
    ]
    buckets = intervals.groupBy(
        *keys, time_bucket(start_col, gap_seconds).alias("_period")
    ).agg(*aggs)

    window = Window.partitionBy(*keys).orderBy("_period")
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros(start_col) - F.unix_micros(max_previous_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        buckets.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )
