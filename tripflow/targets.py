"""Deployment targets: the environments, such as dev and prod, that hold the bronze, silver and gold layers."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tripflow.functions.times import UTC
from tripflow.sources.inputs import FILES_PER_BATCH, ParquetSource, Source, TableSource
from tripflow.sources.scratch import get_shared_folder, generate_unique_name


class ConfigError(ValueError):
    """Raised when the target configuration is invalid."""


@dataclass(frozen=True)
class Target:
    """The trip source and the bronze, silver and gold locations for one environment.

    `extra_rule` is an additional SQL predicate on silver columns that valid trips must satisfy to be kept in silver.
    """

    source: Source
    root: str
    catalog: str | None = None
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    bronze_table: str = "raw_trips"
    silver_table: str = "trips"
    gold_table: str = "weekday_metrics"
    time_zone: str = UTC
    extra_rule: str = "true"

    def __post_init__(self) -> None:
        if self.writes(self.source):
            raise ConfigError(
                f"A target cannot read {self.source}, which is or holds one of its own tables."
            )

    def writes(self, source: Source) -> bool:
        """Return whether `source` names one of the target's tables or overlaps with its root path."""
        if isinstance(source, TableSource):
            return _normalize_table_name(source.name) in map(
                _normalize_table_name, self.table_names()
            )
        path, root = (f"{folder.rstrip('/')}/" for folder in (source.path, self.root))
        return path.startswith(root) or root.startswith(path)

    def qualify(self, schema: str) -> str:
        """Qualify a schema name with the target's catalog, if one is set."""
        return f"{self.catalog}.{schema}" if self.catalog else schema

    def table_names(self) -> list[str]:
        """Return the qualified names of the bronze, silver and gold tables."""
        return [
            f"{self.qualify(self.bronze_schema)}.{self.bronze_table}",
            f"{self.qualify(self.silver_schema)}.{self.silver_table}",
            f"{self.qualify(self.gold_schema)}.{self.gold_table}",
        ]


def load_targets(path: str | Path) -> dict[str, Target]:
    """Read the targets from a TOML file; `conf/targets.toml` shows the format."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"Cannot read the targets in {path}: {error}") from error
    return parse_targets(config)


def parse_targets(config: Mapping[str, Any]) -> dict[str, Target]:
    """Parse each entry in `targets` with `defaults` applied, and validate that the targets do not conflict."""
    targets = {
        name: _parse_target(name, {**config.get("defaults", {}), **settings})
        for name, settings in config.get("targets", {}).items()
    }
    owners: dict[str, str] = {}
    for name, target in targets.items():
        for resource in (
            target.root.rstrip("/"),
            *map(_normalize_table_name, target.table_names()),
        ):
            if resource in owners:
                raise ConfigError(
                    f"Target '{name}' uses {resource}, which target '{owners[resource]}' uses already."
                )
            owners[resource] = name
        if writers := [
            other for other in targets if targets[other].writes(target.source)
        ]:
            raise ConfigError(
                f"Target '{name}' reads {target.source}, which target '{writers[0]}' writes."
            )
    return targets


def select_target(targets: Mapping[str, Target], name: str) -> Target:
    """Return the named target, or raise `ConfigError` if it is not configured."""
    if name not in targets:
        raise ConfigError(
            f"There is no target '{name}'. Configured targets: {', '.join(targets) or 'none'}."
        )
    return targets[name]


def create_scratch_target(
    spark: SparkSession, source: Source, purpose: str = "layers"
) -> Target:
    """Return a target for a one-off run, with unique schema names and a unique root in the shared folder."""
    name = generate_unique_name(purpose)
    return Target(
        source,
        root=f"{get_shared_folder(spark)}/{name}",
        bronze_schema=f"{name}_bronze",
        silver_schema=f"{name}_silver",
        gold_schema=f"{name}_gold",
    )


def _normalize_table_name(table: str) -> str:
    return table.replace("`", "").lower().removeprefix("spark_catalog.")


def _parse_target(name: str, settings: dict[str, Any]) -> Target:
    table = settings.pop("source_table", None)
    path = settings.pop("source_path", None)
    if bool(table) == bool(path):
        raise ConfigError(
            f"Target '{name}' needs exactly one of source_table and source_path."
        )
    files_per_batch = settings.pop("files_per_batch", FILES_PER_BATCH)
    source = (
        TableSource(table, files_per_batch)
        if table
        else ParquetSource(path, files_per_batch)
    )
    try:
        return Target(source, **settings)
    except TypeError as error:
        raise ConfigError(
            f"Target '{name}' has a missing or unknown setting: {error}"
        ) from error
