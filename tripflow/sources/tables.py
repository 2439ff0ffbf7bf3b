"""Parquet tables registered in the Spark catalog with a name and description.

Every table has an explicit location, with its data and streaming checkpoint stored side by side. A new
process can therefore find both even with the in-memory catalog, which starts empty.

All tables are external, so dropping one deletes no files. A managed table with the same name is never modified.
"""

import uuid
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tripflow.schemas import get_column_types
from tripflow.sources import files
from tripflow.sources.inputs import TableSource, align_to_stored_schema
from tripflow.sources.scratch import get_shared_folder, generate_unique_name

_ASIDE_PREFIX = "aside-"
_SHUFFLE_PADDING_COLUMN = "_shuffle_ballast"


class MissingTableError(RuntimeError):
    """Raised when a table is read before any job has written it."""


class TableOwnershipError(RuntimeError):
    """Raised when a table name is already used by a table that the store does not own."""


class _CatalogEntry(NamedTuple):
    """Catalog metadata for a table."""

    kind: str
    location: str
    columns: list[tuple[str, str]]


@dataclass(frozen=True)
class Store:
    """A catalog schema, given as `schema` or `catalog.schema`, and the root folder of its tables.

    The store owns the catalog entries located under `home`, which defaults to `root`. A `suffix`
    registers its tables under temporary names until they are ready to be read.
    """

    spark: SparkSession
    schema: str
    root: str
    home: str | None = None
    suffix: str = ""

    def table(self, name: str, description: str, *partitions: str) -> "Table":
        """Return a handle to a table in this store without creating the table."""
        return Table(self, name, description, partitions)


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Return a new, empty store in the shared folder, isolated from the tables of other runs."""
    name = generate_unique_name(purpose)
    return Store(spark, name, f"{get_shared_folder(spark)}/{name}")


@dataclass(frozen=True)
class Table:
    """A table in a store, optionally partitioned by the columns in `partitions`."""

    store: Store
    short_name: str
    description: str
    partitions: tuple[str, ...] = ()

    @property
    def partition(self) -> str:
        """The top-level partition column."""
        return self.partitions[0]

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the table belongs to."""
        return self.store.spark

    @property
    def name(self) -> str:
        """The qualified table name to use in SQL."""
        return f"{self.store.schema}.{self.short_name}{self.store.suffix}"

    @property
    def folder(self) -> str:
        """The base folder for the table's data and metadata."""
        return f"{self.store.root}/{self.short_name}"

    @property
    def location(self) -> str:
        """The folder containing the Parquet data files."""
        return f"{self.folder}/rows"

    @property
    def progress(self) -> str:
        """The checkpoint location of the streaming query that writes to the table."""
        return f"{self.folder}/progress"

    def new_aside_folder(self) -> str:
        """Return a unique path for staging new files or holding files removed from the table."""
        return f"{self.folder}/{_ASIDE_PREFIX}{uuid.uuid4().hex[:12]}"

    def aside_folders(self) -> list[str]:
        """List the existing folders for staged or removed files."""
        return [
            f"{self.folder}/{name}"
            for name in files.list_names_with_prefix(
                self.spark, self.folder, _ASIDE_PREFIX
            )
        ]

    def is_written(self) -> bool:
        """Return whether any job has written to the table, even if it wrote no rows."""
        return not files.is_empty(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the table as a batch DataFrame."""
        self.attach()
        return TableSource(self.name).read(self.spark)

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        self.attach()
        return TableSource(self.name).stream(self.spark)

    def attach(self) -> None:
        """Register the existing data in the catalog if it is not already registered."""
        if self._is_shown_by(self._entry()):
            return
        if not self.is_written():
            raise MissingTableError(
                f"{self.name} has not been written yet; nothing is in {self.location}."
            )
        self.declare(self.stored_schema())

    def stored_schema(self) -> StructType:
        """Return the merged schema of the table's Parquet files."""
        return (
            self.spark.read.options(**self._options())
            .parquet(self.location, mergeSchema=True)
            .schema
        )

    def declare(self, schema: StructType) -> None:
        """Register the table with `schema` and sync its partitions, replacing a stale entry owned by the store.

        A partition column missing from `schema` is assumed to be a batch ID.
        """
        if not self.register(schema):
            self._find_partitions()
        self.spark.catalog.refreshTable(self.name)

    def register(self, schema: StructType) -> bool:
        """Like `declare`, but skip the partition sync for a matching entry. Return True if an entry was created."""
        spark = self.spark
        table_schema = self._columns(schema)
        files.make_folder(spark, self.location)
        if self._is_shown_by(
            entry := self._entry()
        ) and entry.columns == get_column_types(table_schema):
            return False
        root, location = (
            _quote_sql_string(files.qualify_path(spark, path))
            for path in (self.store.root, self.location)
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partitions)})" if self.partitions else ""
        )
        options = ", ".join(
            f"{key} {_quote_sql_string(value)}"
            for key, value in self._options().items()
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.store.schema} LOCATION {root}")
        self.release_name()
        spark.sql(
            f"CREATE TABLE {self.name} ({table_schema.toDDL()}) USING parquet OPTIONS ({options}) "
            f"{partition_clause} LOCATION {location} COMMENT {_quote_sql_string(self.description)}"
        )
        self._find_partitions()
        return True

    def release_name(self, from_anywhere: bool = False) -> None:
        """Drop the catalog entry with this name, keeping its files. Raise if the store does not own the entry.

        `from_anywhere` also allows dropping an external table located outside the store's home folder.
        """
        if not (entry := self._entry()):
            return
        if entry.kind != "EXTERNAL" or not (from_anywhere or self._is_at_home(entry)):
            raise TableOwnershipError(
                f"The name {self.name} is taken by a table that is not kept in {self.store.home or self.store.root}. "
                "It was left as it is; configure another name, or drop that table yourself."
            )
        self.spark.sql(f"DROP TABLE {self.name}")

    def free_name(self, from_anywhere: bool = False) -> None:
        """Like `release_name`, but keep an entry that already points to this table's location."""
        if not self._is_shown_by(self._entry()):
            self.release_name(from_anywhere)

    def release_stale_name(self) -> None:
        """Drop the entry with this name only if it points to another location under the store's home folder."""
        if (
            (entry := self._entry())
            and self._is_at_home(entry)
            and not self._is_shown_by(entry)
        ):
            self.release_name()

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for writing, so that each partition goes to few tasks and large partitions are split.

        Spark splits by compressed size, and identical rows compress to almost nothing. Padding each row with two
        random bytes during the shuffle bounds the rows per task without affecting partition assignment.
        """
        padded_df = df.withColumn(
            _SHUFFLE_PADDING_COLUMN, F.floor(F.rand(0) * (1 << 16))
        ).hint("rebalance", self.partition)
        # Always true, but only known at run time, which stops Spark from pruning the column before the shuffle.
        return padded_df.filter(
            F.col(_SHUFFLE_PADDING_COLUMN) + F.spark_partition_id() >= 0
        ).drop(_SHUFFLE_PADDING_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.location, "overwrite", list(self.partitions) or None)
        self.declare(df.schema)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the files of other partitions untouched."""
        self._insert(df, overwrite=True)

    def overwrite_batch(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite a single partition of a table partitioned by batch ID."""
        df.write.mode("overwrite").parquet(
            f"{self.location}/{self.partition}={batch_id}"
        )
        self.register(df.schema)
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self.partition} = {batch_id})"
        )
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._insert(df, overwrite=False)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        """Insert through the catalog, which registers new partitions without listing the existing ones."""
        self.register(df.schema)
        # A streaming micro-batch has its own session, which caches table metadata separately.
        df.sparkSession.catalog.refreshTable(self.name)
        align_to_stored_schema(df, self._columns(df.schema)).write.insertInto(
            self.name, overwrite
        )
        self.spark.catalog.refreshTable(self.name)

    def _options(self) -> dict[str, str]:
        """Return the data source options. Recursive lookup lets an unpartitioned table keep files in subfolders."""
        return (
            {"partitionOverwriteMode": "dynamic"}
            if self.partitions
            else {"recursiveFileLookup": "true"}
        )

    def _columns(self, schema: StructType) -> StructType:
        table_schema = StructType(
            [field for field in schema if field.name not in self.partitions]
        ).toNullable()
        for name in self.partitions:
            table_schema.add(
                name, schema[name].dataType if name in schema.names else LongType()
            )
        return table_schema

    def _find_partitions(self) -> None:
        if self.partitions:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _entry(self) -> _CatalogEntry | None:
        """Return the catalog entry with this name, if any. DESCRIBE avoids the file listing that a read triggers."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        describe_rows = [
            (row.col_name, row.data_type)
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        ]
        metadata = dict(describe_rows)
        columns = list(takewhile(all, describe_rows))
        location = (
            files.qualify_path(self.spark, metadata["Location"])
            if "Location" in metadata
            else ""
        )
        return _CatalogEntry(metadata.get("Type"), location, columns)

    def _is_shown_by(self, entry: _CatalogEntry | None) -> bool:
        return bool(entry) and entry[:2] == (
            "EXTERNAL",
            files.qualify_path(self.spark, self.location),
        )

    def _is_at_home(self, entry: _CatalogEntry) -> bool:
        home_path = files.qualify_path(self.spark, self.store.home or self.store.root)
        return entry.kind == "EXTERNAL" and entry.location.startswith(f"{home_path}/")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
