"""The medallion layers: bronze holds raw source rows, silver the valid trips, and gold the weekday report.

    source --stream--> bronze --stream--> silver --batch--> gold

A target's tables and checkpoints are stored in a numbered generation folder under its root. A full refresh
builds the next generation and then switches to it, which resets all of them in one step.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.cleaning import valid_trips
from tripflow.operators.metrics import weekday_report
from tripflow.schemas import (
    BRONZE_DESCRIPTION,
    GOLD_DESCRIPTION,
    SILVER_DESCRIPTION,
    SILVER_SCHEMA,
)
from tripflow.sources import files, ownership
from tripflow.sources.journals import Journal
from tripflow.sources.loads import METADATA_COLUMNS, LoadSource, LoadTable, with_origin
from tripflow.sources.sinks import append_stream
from tripflow.sources.tables import Store, Table
from tripflow.targets import Target, select_target

_log = logging.getLogger(__name__)

_GENERATION_PREFIX = "generation-"
# A generation with the started marker only becomes current once it also has the finished marker.
_STARTED = "_refresh_started"
_FINISHED = "_refresh_finished"


class RuleChangedError(RuntimeError):
    """Raised when the configured cleaning rule differs from the one applied to existing silver data."""


class RebuiltBronzeError(RuntimeError):
    """Raised when streaming from a bronze table that is overwritten rather than appended to."""


@dataclass(frozen=True)
class Layers:
    """A target's bronze, silver and gold tables and their generation folder."""

    target: Target
    generation: str
    bronze: LoadTable
    silver: LoadTable
    gold: Table

    def by_name(self) -> dict[str, Table]:
        """Return the tables keyed by layer name, in pipeline order."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    @property
    def erasures(self) -> str:
        """The path of the erased trip IDs, stored outside the generation folders to survive a full refresh."""
        return f"{self.target.root.rstrip('/')}/erasures/{self.bronze.short_name}_erased/rows"


def open_layers(spark: SparkSession, target: Target) -> Layers:
    """Open the target's current tables, whichever process wrote them, and finish any interrupted file replacement."""

    def is_usable(folder: str) -> bool:
        return files.exists(spark, f"{folder}/{_FINISHED}") or not files.exists(
            spark, f"{folder}/{_STARTED}"
        )

    layers = _layers_for_generation(
        spark,
        target,
        next(filter(is_usable, _list_generation_paths(spark, target)[1:])),
    )
    layers.silver.finish_replacement()
    layers.bronze.finish_replacement()
    return layers


def list_inactive_generations(layers: Layers) -> list[str]:
    """List the folders of previous generations and failed refreshes."""
    spark = layers.gold.spark
    inactive_paths = (
        path
        for path in _list_generation_paths(spark, layers.target)
        if path != layers.generation
    )
    return [path for path in inactive_paths if files.exists(spark, path)]


def read_erased_ids(layers: Layers) -> DataFrame:
    """Read the erased trip IDs. This dataset is not registered in the catalog."""
    return layers.gold.spark.read.schema("trip_id long").parquet(layers.erasures)


def add_erased_ids(layers: Layers, trips: DataFrame) -> None:
    """Record the trips' IDs as erased so that future loads exclude them."""
    ids = trips.select(F.col("trip_id").cast("long")).dropna().distinct()
    exclude_erased(layers, ids).write.parquet(layers.erasures, "append")


def exclude_erased(layers: Layers, rows: DataFrame) -> DataFrame:
    """Filter out rows with an erased `trip_id` from a batch or streaming DataFrame."""
    if not files.exists(layers.gold.spark, layers.erasures) or "trip_id" not in map(
        str.lower, rows.columns
    ):
        return rows
    return rows.join(
        read_erased_ids(layers).toDF("_erased"),
        F.col("trip_id") == F.col("_erased"),
        "left_anti",
    )


def clean_trips(layers: Layers, raw_df: DataFrame) -> DataFrame:
    """Return the valid trips that pass the target's extra rule, with silver columns and bronze metadata columns."""
    trips = valid_trips(raw_df, layers.target.time_zone).filter(
        layers.target.extra_rule
    )
    return trips.select(
        *SILVER_SCHEMA.names,
        *(name for name in METADATA_COLUMNS if name in raw_df.columns),
    )


def configured_rule(layers: Layers) -> str:
    """Serialize the target's time zone and extra rule to the JSON stored in a table's rule journal."""
    return json.dumps(
        {"time_zone": layers.target.time_zone, "extra_rule": layers.target.extra_rule}
    )


def is_silver_rule_current(layers: Layers) -> bool:
    """Return whether all streamed silver data was cleaned with the target's current time zone and extra rule."""
    return _rule_journal(layers).latest() == configured_rule(layers)


def check_rule_unchanged(layers: Layers) -> None:
    """Raise `RuleChangedError` if streamed silver data was cleaned with a rule other than the target's."""
    if layers.silver.loads.has(0) and not is_silver_rule_current(layers):
        raise RuleChangedError(
            f"{layers.silver.name} follows the rule {_rule_journal(layers).latest()}, but the target has "
            f"{configured_rule(layers)}. Run change-rule to apply that to all history."
        )


@contextmanager
def changing_rule(layers: Layers) -> Iterator[None]:
    """Catch silver up with bronze, then yield for the caller to replace it. Updates are rejected until that succeeds."""
    _rule_journal(layers).append("unfinished change")
    _append_silver(layers)
    yield
    _rule_journal(layers).append(configured_rule(layers))


def read_bronze_stream(layers: Layers, after_load: int = -1) -> DataFrame:
    """Read bronze as a stream. Raise if it was rebuilt in batch, since the next rebuild would replay every row."""
    if layers.bronze.is_rebuilt():
        raise _rebuilt_bronze_error(layers)
    return exclude_erased(layers, layers.bronze.stream(after_load))


def stream_bronze(layers: Layers) -> None:
    """Append new source rows to bronze with all columns unchanged, excluding erased trips."""

    def prepare_load(batch_df: DataFrame, load_number: int) -> DataFrame:
        return with_origin(exclude_erased(layers, batch_df), load_number)

    append_stream(layers.target.source, layers.bronze, prepare_load)


def stream_silver(layers: Layers) -> None:
    """Append the valid trips from new bronze rows to silver, no matter how late they arrive."""
    if layers.bronze.is_rebuilt():
        raise _rebuilt_bronze_error(layers)
    if not is_silver_rule_current(layers):
        check_rule_unchanged(layers)
        _rule_journal(layers).append(configured_rule(layers))
    _append_silver(layers)


def rebuild_bronze(layers: Layers) -> None:
    """Overwrite bronze with the full source, excluding erased trips."""
    _overwrite(
        layers.bronze,
        exclude_erased(layers, layers.target.source.read(layers.bronze.spark)),
    )


def rebuild_silver(layers: Layers) -> None:
    """Overwrite silver with the valid trips from the bronze table."""
    _overwrite(
        layers.silver,
        clean_trips(layers, layers.bronze.read()).select(SILVER_SCHEMA.names),
    )


def refresh_gold(layers: Layers) -> None:
    """Overwrite gold with the weekday report over all of silver. Only four columns are scanned."""
    _overwrite(layers.gold, weekday_report(layers.silver.read()))


def update_gold(layers: Layers, is_stale: bool = False) -> None:
    """Refresh gold if `is_stale` is set, or if silver has had a new load or rule change since gold was written."""
    # The marker is stored with gold's data files, so any overwrite of gold, even a partial one, deletes it.
    marker = f"{layers.gold.location}/_load_{layers.silver.loads.last()}_rule_{_rule_journal(layers).last()}"
    if is_stale or not files.exists(layers.gold.spark, marker):
        refresh_gold(layers)
        files.touch(layers.gold.spark, marker)


def update(spark: SparkSession, target: Target) -> Layers:
    """Incrementally load new source rows into bronze and silver, refresh gold, and stop.

    The run can be interrupted at any point; the next run still writes each source row exactly once. Only new
    source files are read, and silver is not rescanned if it has not changed since gold was written.
    """
    layers = open_layers(spark, target)
    _run_incremental_update(layers)
    return layers


def update_target(
    spark: SparkSession, targets: Mapping[str, Target], name: str
) -> Layers:
    """Run the incremental update for the configured target called `name`."""
    return update(spark, select_target(targets, name))


def full_refresh(spark: SparkSession, target: Target) -> Layers:
    """Reprocess the source from the beginning. Required after source rows are modified in place.

    Readers see the old tables until the new gold is written, and keep them if the refresh fails. Later updates
    resume from the new generation, and previous generations are never read again. Old files created by this run
    are deleted; the rest stay on disk until their owner removes them.
    """
    previous_tables = open_layers(spark, target).by_name()
    folder = _list_generation_paths(spark, target)[0]
    for table in previous_tables.values():
        table.free_name()
    files.touch(spark, f"{folder}/{_STARTED}")
    # Build the new tables under staging names, then register them under the final names.
    staging = _layers_for_generation(spark, target, folder, suffix="_refreshing")
    layers = _layers_for_generation(spark, target, folder)
    try:
        _run_incremental_update(staging)
        files.touch(spark, f"{folder}/{_FINISHED}")
        for name, table in layers.by_name().items():
            table.declare(staging.by_name()[name].read().schema)
    finally:
        for table in staging.by_name().values():
            table.release_name()
    for table in previous_tables.values():
        ownership.remove_owned_files(spark, table.location)
    _log.info(
        "The tables are now in %s. The other generations beside it can be removed.",
        folder,
    )
    return layers


def rebuild(spark: SparkSession, target: Target) -> Layers:
    """Overwrite all three layers in batch, each from its persisted upstream layer.

    Rebuilt tables have no streaming checkpoints, so resuming incremental updates requires a full refresh.
    Stale external tables with the same names are dropped from the catalog, but their files are kept.
    """
    layers = open_layers(spark, target)
    for table in layers.by_name().values():
        table.free_name(from_anywhere=True)
    rebuild_bronze(layers)
    rebuild_silver(layers)
    refresh_gold(layers)
    return layers


def _run_incremental_update(layers: Layers) -> None:
    stream_bronze(layers)
    stream_silver(layers)
    update_gold(layers)


def _append_silver(layers: Layers) -> None:
    append_stream(
        LoadSource(layers.bronze),
        layers.silver,
        lambda batch_df, _: clean_trips(layers, batch_df),
    )


def _overwrite(table: Table, rows: DataFrame) -> None:
    table.overwrite(rows)
    ownership.register_write(table.spark, table.location)


def _rule_journal(layers: Layers) -> Journal:
    return Journal(layers.silver.spark, f"{layers.silver.folder}/rules")


def _rebuilt_bronze_error(layers: Layers) -> RebuiltBronzeError:
    return RebuiltBronzeError(
        f"{layers.bronze.name} was rebuilt in batch, so no stream can tell its new rows. Run a full refresh first."
    )


def _layers_for_generation(
    spark: SparkSession, target: Target, generation: str, suffix: str = ""
) -> Layers:
    def create_store(layer: str, schema: str) -> Store:
        return Store(
            spark, target.qualify(schema), f"{generation}/{layer}", target.root, suffix
        )

    return Layers(
        target,
        generation,
        LoadTable(
            create_store("bronze", target.bronze_schema),
            target.bronze_table,
            BRONZE_DESCRIPTION,
        ),
        LoadTable(
            create_store("silver", target.silver_schema),
            target.silver_table,
            SILVER_DESCRIPTION,
        ),
        create_store("gold", target.gold_schema).table(
            target.gold_table, GOLD_DESCRIPTION
        ),
    )


def _list_generation_paths(spark: SparkSession, target: Target) -> list[str]:
    """Return the next generation's path, followed by the others from newest down to generation 1."""
    suffixes = (
        name.removeprefix(_GENERATION_PREFIX)
        for name in files.list_names_with_prefix(spark, target.root, _GENERATION_PREFIX)
    )
    numbers = sorted(
        {1, *(int(suffix) for suffix in suffixes if suffix.isdigit())}, reverse=True
    )
    return [
        f"{target.root.rstrip('/')}/{_GENERATION_PREFIX}{number}"
        for number in (numbers[0] + 1, *numbers)
    ]
