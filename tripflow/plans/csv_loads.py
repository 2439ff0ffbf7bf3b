"""Batch and incremental CSV ingestion. Malformed lines are quarantined and never fail a load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rules import passes_rules
from tripflow.functions.times import UTC
from tripflow.operators.cleaning import enrich, to_silver
from tripflow.schemas import BRONZE_DESCRIPTION, SILVER_DESCRIPTION, SILVER_SCHEMA
from tripflow.sources.csv_files import (
    parse_valid_lines,
    get_malformed_lines,
    read_lines,
    stream_lines,
)
from tripflow.sources.inputs import FILES_PER_BATCH
from tripflow.sources.scratch import cached
from tripflow.sources.sinks import prepare_sink_table, process_batches
from tripflow.sources.tables import Store, Table

_MALFORMED_DESCRIPTION = (
    "CSV lines that could not be loaded, with the file that they came in."
)


@dataclass(frozen=True)
class CsvIngest:
    """The output tables for a landing folder, each partitioned by micro-batch."""

    bronze: Table
    silver: Table
    malformed: Table
    audit: Table


def load_csv_folder(folder: str, store: Store) -> tuple[Table, Table]:
    """Overwrite the trips and malformed-lines tables from the folder's CSV files, and return both."""
    trips_table = store.table("csv_trips", "Trips loaded from CSV files, valid or not.")
    malformed_table = store.table("csv_malformed_lines", _MALFORMED_DESCRIPTION)
    lines = read_lines(store.spark, folder)
    trips_table.overwrite(parse_valid_lines(lines))
    malformed_table.overwrite(get_malformed_lines(lines))
    return trips_table, malformed_table


def ingest_landing_folder(
    folder: str, store: Store, files_per_batch: int = FILES_PER_BATCH, zone: str = UTC
) -> CsvIngest:
    """Ingest files that arrived since the last run into bronze and silver, writing one audit row per file.

    Each micro-batch overwrites its own partition of each table, so replaying it after a crash creates no duplicates.
    """
    tables = CsvIngest(
        store.table("landed_raw_trips", BRONZE_DESCRIPTION, "batch"),
        store.table("landed_trips", SILVER_DESCRIPTION, "batch"),
        store.table("landed_malformed_lines", _MALFORMED_DESCRIPTION, "batch"),
        store.table(
            "landed_files",
            "Malformed lines, loaded rows and valid trips of each file.",
            "batch",
        ),
    )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        def read_batch(table: Table) -> DataFrame:
            return table.read().filter(F.col("batch") == batch_id)

        with cached(lines):
            tables.bronze.overwrite_batch(batch_id, parse_valid_lines(lines))
            tables.malformed.overwrite_batch(batch_id, get_malformed_lines(lines))
        bronze_df = read_batch(tables.bronze)
        tables.silver.overwrite_batch(batch_id, to_silver(bronze_df, zone))
        tables.audit.overwrite_batch(
            batch_id, _build_audit(bronze_df, read_batch(tables.malformed))
        )

    lines = stream_lines(store.spark, folder, files_per_batch)
    parsed_df = parse_valid_lines(lines)
    malformed_df = get_malformed_lines(lines)
    prepare_sink_table(tables.bronze, parsed_df)
    tables.malformed.declare(malformed_df.schema)
    tables.silver.declare(SILVER_SCHEMA)
    tables.audit.declare(_build_audit(parsed_df, malformed_df).schema)
    process_batches(lines, tables.bronze, write_batch)
    return tables


def _build_audit(parsed_df: DataFrame, malformed_df: DataFrame) -> DataFrame:
    validity_df = enrich(parsed_df).select(
        "file_name", passes_rules().eqNullSafe(True).alias("is_valid")
    )
    return (
        validity_df.unionByName(
            malformed_df.select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("is_valid")).alias("malformed_lines"),
            F.count("is_valid").alias("loaded_rows"),
            F.count_if("is_valid").alias("valid_trips"),
        )
    )
