"""Queries that write the bronze, silver and gold tables and read back the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.metrics import sort_by_weekday
from tripflow.plans import inspection, layers
from tripflow.queries.inputs import ARCHIVED_TRIPS, TEXT_TRIPS, TRIPS, source
from tripflow.targets import Target, create_scratch_target

TARGET_SOURCES = {"prod": TRIPS, "staging": TEXT_TRIPS, "dev": ARCHIVED_TRIPS}


def layers_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source with string timestamps through bronze and silver, and return the refreshed gold table."""
    return sort_by_weekday(
        layers.update(spark, _target(spark, data_dir, TEXT_TRIPS)).gold.read()
    )


def layers_batch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all three layers from the main source, and return gold in weekday order."""
    return sort_by_weekday(layers.rebuild(spark, _target(spark, data_dir)).gold.read())


def layers_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same update for prod, staging and dev, each with its own source, and union their gold tables."""
    targets = {
        name: _target(spark, data_dir, table) for name, table in TARGET_SOURCES.items()
    }
    reports = (
        layers.update_target(spark, targets, name)
        .gold.read()
        .select(F.lit(name).alias("target"), "*")
        for name in targets
    )
    return reduce(DataFrame.unionByName, reports)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main source into bronze without transforming it."""
    tables = layers.open_layers(spark, _target(spark, data_dir))
    layers.stream_bronze(tables)
    return tables.bronze.read()


def silver_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source with string timestamps into bronze, then stream bronze into silver."""
    tables = layers.open_layers(spark, _target(spark, data_dir, TEXT_TRIPS))
    layers.stream_bronze(tables)
    layers.stream_silver(tables)
    return tables.silver.read()


def silver_batch_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main source into bronze, then overwrite silver from bronze in a single batch."""
    tables = layers.open_layers(spark, _target(spark, data_dir))
    layers.rebuild_bronze(tables)
    layers.rebuild_silver(tables)
    return tables.silver.read()


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the layers and return up to ten rows from each."""
    return inspection.preview(layers.rebuild(spark, _target(spark, data_dir)))


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the layers and validate them against the source, each other and the cleaning rules."""
    return inspection.validate(layers.rebuild(spark, _target(spark, data_dir)))


def _target(spark: SparkSession, data_dir: str, table: str = TRIPS) -> Target:
    return create_scratch_target(spark, source(data_dir, table))
