"""Globally sorted trip exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.times import day_of_week, cast_to_timestamp
from tripflow.operators.sampling import stored_row_hash
from tripflow.schemas import PICKUP, WEEKDAY
from tripflow.sources.scratch import materialize


def export_by_weekday(source_df: DataFrame, folder: str) -> None:
    """Write a Parquet scan of raw trips to a new folder, sorted by pickup weekday with nulls first.

    Sorting by weekday alone would limit parallelism to eight tasks. Pickup time and a hash of the row's source
    position act as tiebreakers, so range partitioning can split the data anywhere, even among duplicate rows.
    """
    pickup = cast_to_timestamp(F.col(PICKUP), source_df.schema[PICKUP].dataType)
    keyed_df = source_df.select(
        day_of_week(pickup).alias(WEEKDAY),
        "*",
        stored_row_hash(source_df).alias("_tie"),
    )
    keyed_df.orderBy(F.asc_nulls_first(WEEKDAY), PICKUP, "_tie").drop(
        "_tie"
    ).write.parquet(folder)


def read_in_export_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read a sorted export and add each row's 1-based `sort_position` without re-sorting."""
    export_df = spark.read.parquet(folder)
    file_name = F.col("_metadata.file_name")
    # Spark numbers output files by task, then by chunk within the task: part-00012-<job>-c003.snappy.parquet.
    file_sort_keys = {
        "_task": F.regexp_extract(file_name, r"^part-(\d+)", 1).cast("int"),
        "_chunk": F.regexp_extract(file_name, r"[-.]c(\d+)\.", 1).cast("int"),
    }
    row_counts = export_df.groupBy(
        file_name.alias("_file"),
        *(expr.alias(name) for name, expr in file_sort_keys.items())
    ).count()
    # The unpartitioned window is safe because there is only one row per file.
    row_offset = F.sum("count").over(Window.orderBy(*file_sort_keys)) - F.col("count")
    offsets = materialize(row_counts.select("_file", row_offset.alias("_rows_before")))
    return (
        export_df.select(
            "*", file_name.alias("_file"), F.col("_metadata.row_index").alias("_row")
        )
        .join(offsets, "_file")
        .select(
            (F.col("_rows_before") + F.col("_row") + 1).alias("sort_position"),
            *export_df.columns
        )
    )
