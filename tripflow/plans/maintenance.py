"""Table maintenance: small-file compaction, trip erasure, and reprocessing history after a cleaning rule change.

Each job writes to a staging location and then swaps the staged files with the ones they replace. Load numbers are
preserved, so every stream resumes where it left off. An interrupted swap is completed by the next job that opens
the layers. Run these jobs only when no other job is using the target.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import layers as plan
from tripflow.plans import live
from tripflow.plans.layers import Layers
from tripflow.sources.loads import ORIGIN, PARTITION, LoadTable, get_data_file_column
from tripflow.sources.scratch import materialized
from tripflow.targets import Target

TARGET_FILE_BYTES = 128 << 20


def compact(
    spark: SparkSession, target: Target, file_bytes: int = TARGET_FILE_BYTES
) -> Layers:
    """Update the layers, then compact small bronze and silver files into files of about `file_bytes`.

    A file counts as small if it is under half that size, and at most one remains per table. Compaction does not
    read larger files or shuffle, and every layer keeps the same multiset of rows.
    """
    layers = plan.update(spark, target)
    for table in (layers.bronze, layers.silver):
        _compact_small_files(table, file_bytes)
    return layers


def erase_trips(spark: SparkSession, target: Target, trips: DataFrame) -> Layers:
    """Update the layers, then permanently delete the given `trip_id`s from the layers and the live tables.

    Only files containing those trips are rewritten. The source is not modified; the IDs are recorded so that no
    later update, refresh or rebuild reloads them. The job is idempotent, and a rerun completes an interrupted run.
    The trips are physically deleted once `list_retired_files` returns no rows.
    """
    layers = plan.open_layers(spark, target)
    if not layers.bronze.is_rebuilt():
        plan.update(spark, target)
    # Fail fast if bronze has no trip_id column, before recording an erasure that later updates could not apply.
    layers.bronze.read().select("trip_id")
    plan.add_erased_ids(layers, trips)
    if layers.bronze.is_rebuilt():
        live.purge_erased_trips(layers)
        return plan.rebuild(spark, target)

    live.drop_stale_catalog_entries(layers)
    bronze_df = layers.bronze.stored()
    rows_to_erase = bronze_df.select(
        "trip_id", ORIGIN, get_data_file_column(bronze_df)
    ).join(plan.read_erased_ids(layers), "trip_id", "left_semi")
    with materialized(
        rows_to_erase.select(ORIGIN, "file").distinct()
    ) as affected_files:
        if not affected_files.isEmpty():
            _erase_from_files(
                layers,
                affected_files.select("file").distinct(),
                affected_files.select(ORIGIN),
            )
    return layers


def change_rule(spark: SparkSession, target: Target) -> Layers:
    """Reprocess all stored bronze rows with the target's new extra rule or time zone, and refresh gold.

    The source is not read, and bronze and its checkpoint are unchanged. Readers see the old silver table until the
    new one is complete. Updates are rejected until the job succeeds; after that, rerunning it changes nothing.
    Any live weekday report is rebuilt with the new rule, and the other live tables keep their checkpoints.
    """
    layers = plan.open_layers(spark, target)
    # Fail before changing anything if the rule is not a valid predicate on the silver columns.
    plan.clean_trips(layers, layers.bronze.read())
    if layers.bronze.is_rebuilt():
        plan.rebuild_silver(layers)
        plan.refresh_gold(layers)
    else:
        if not plan.is_silver_rule_current(layers):
            with (
                plan.changing_rule(layers),
                materialized(layers.silver.data_files()) as silver_files,
            ):
                layers.silver.replace_files(
                    silver_files, [plan.clean_trips(layers, layers.bronze.stored())]
                )
        plan.stream_silver(layers)
        plan.update_gold(layers)
    live.apply_rule_change(layers)
    return layers


def list_retired_files(spark: SparkSession, target: Target) -> DataFrame:
    """Return the `path` and `size` of each unused data file or streaming state file under the target's root.

    Refreshes, maintenance and interrupted jobs leave these files behind. A job only deletes files created by its
    own run, so the target's owner must delete these while no job is running.
    """
    layers = plan.open_layers(spark, target)
    # Fail on a missing table; otherwise a wrong table name would produce a misleadingly empty result.
    for table in layers.by_name().values():
        table.attach()
    tables = [layers.bronze, layers.silver, *live.list_live_tables(layers)]
    folders = [
        *plan.list_inactive_generations(layers),
        *live.list_retired_folders(layers),
    ]
    folders += chain.from_iterable(table.aside_folders() for table in tables)
    files_df = spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    is_data_or_state_file = F.col("path").endswith(".parquet") | F.col("path").contains(
        "/progress/state/"
    )
    return files_df.filter(is_data_or_state_file).select(
        "path", F.col("length").alias("size")
    )


def _compact_small_files(table: LoadTable, file_bytes: int) -> None:
    # Compacted rows take less space, so a pass can produce small files again, but always fewer than before.
    while True:
        small_files = table.data_files().filter(F.col("size") < file_bytes // 2)
        file_count, total_bytes, latest_partition = small_files.agg(
            F.count("*"), F.sum("size"), F.max(PARTITION)
        ).first()
        if file_count < 2:
            return
        stored_df = table.stored()
        rows_to_compact = stored_df.filter(
            stored_df.metadataColumn("_metadata")["file_size"] < file_bytes // 2
        )
        table.replace_files(
            small_files,
            [
                rows_to_compact.withColumn(PARTITION, F.lit(latest_partition)).coalesce(
                    max(total_bytes // file_bytes, 1)
                )
            ],
        )


def _erase_from_files(
    layers: Layers, bronze_files: DataFrame, origins: DataFrame
) -> None:
    """Rewrite the affected files without the erased trips.

    Silver has no trip IDs, so its rows for the affected origins are recomputed from the remaining bronze rows.
    Bronze is rewritten last: while it still contains the trips, a retry repeats all the other steps.
    """
    retained_dfs = [
        plan.exclude_erased(layers, df) for df in layers.bronze.rows_in(bronze_files)
    ]
    with (
        materialized(_find_files_by_origin(layers.silver, origins)) as silver_files,
        materialized(_find_files_by_origin(layers.bronze, origins)) as source_files,
    ):
        unaffected_dfs = (
            df.join(origins, ORIGIN, "left_anti")
            for df in layers.silver.rows_in(silver_files)
        )
        source_dfs = (
            df.join(origins, ORIGIN, "left_semi")
            for df in layers.bronze.rows_in(source_files)
        )
        reprocessed_dfs = (
            plan.clean_trips(layers, plan.exclude_erased(layers, df))
            for df in source_dfs
        )
        layers.silver.replace_files(
            silver_files, chain(unaffected_dfs, reprocessed_dfs)
        )
    plan.update_gold(layers, is_stale=True)
    live.purge_erased_trips(layers)
    layers.bronze.replace_files(bronze_files, retained_dfs)


def _find_files_by_origin(table: LoadTable, origins: DataFrame) -> DataFrame:
    stored_df = table.stored()
    origin_files = stored_df.select(ORIGIN, get_data_file_column(stored_df)).distinct()
    return origin_files.join(origins, ORIGIN, "left_semi").select("file").distinct()
