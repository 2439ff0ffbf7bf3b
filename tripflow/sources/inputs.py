"""Append-only sources that support batch and streaming reads.

Streaming rows directly requires a fixed schema at startup. Streaming `arrivals` does not: `rows_of` reads each
micro-batch with that batch's own schema.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import methodcaller

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripflow.sources import files

# Process a backlog in micro-batches of this many files, so a failure only reprocesses one batch.
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text")


class ColumnTypeMismatchError(RuntimeError):
    """Raised when an incoming column's type differs from its stored type."""


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time.

    By default, Spark silently skips files that are a week older than the newest one it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d").option(
        "maxFilesPerTrigger", files_per_batch
    )


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    load: Callable[[DataStreamReader], DataFrame],
) -> DataFrame:
    """Stream a folder and its partitions using `load` and `build_file_stream_reader`, reading each file once.

    Spark lists the whole batch again for every file name that looks like a glob, such as `trips[1].csv`. Only
    partitioned and recursive listings deduplicate those entries. An unpartitioned folder is therefore listed
    recursively, and the extra files found in non-partition subfolders are filtered out without being opened.
    """
    reader = build_file_stream_reader(spark, files_per_batch)
    if not files.is_folder(spark, folder) or files.has_partitions(spark, folder):
        return load(reader)
    stream_df = load(reader.option("recursiveFileLookup", True))
    depth = len(re.findall("[^/]+", files.qualify_path(spark, folder)))
    # Also match partition folders, since the first one may appear while the stream is running.
    source_file_pattern = rf"\A(?:[^/]++/++){{{depth}}}(?:[^/=]++=[^/]*+/)*+[^/]++\z"
    return stream_df.filter(
        stream_df.metadataColumn("_metadata")["file_path"].rlike(source_file_pattern)
    )


@dataclass(frozen=True)
class TableSource:
    """A source backed by a catalog table."""

    name: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh the table and read all of its current rows."""
        spark.catalog.refreshTable(self.name)
        return spark.read.table(self.name)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows as they are appended."""
        if folder := self._flat_folder(spark):
            return read_folder_stream(
                spark, folder, self.files_per_batch, methodcaller("table", self.name)
            )
        return build_file_stream_reader(spark, self.files_per_batch).table(self.name)

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the rows directly, since the catalog provides the schema."""
        return self.stream(spark)

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch unchanged."""
        return batch_df

    def _flat_folder(self, spark: SparkSession) -> str | None:
        """Return the table location if it is file-based, unpartitioned and does not set `recursiveFileLookup`."""
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        has_lookup_option = (
            "recursivefilelookup" in details.get("Storage Properties", "").lower()
        )
        is_flat = (
            details.get("Provider", "").lower() in _FILE_FORMATS
            and "# Partition Information" not in details
        )
        return details.get("Location") if is_flat and not has_lookup_option else None


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a Parquet folder or a single Parquet file."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current rows at the path, merging the file schemas by column name."""
        return self._merged(spark.read, [self.path])

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows as files are added. Schema inference opens every existing file."""
        load = methodcaller(
            "load", self._pattern(spark), "parquet", self.read(spark).schema
        )
        return read_folder_stream(spark, self.path, self.files_per_batch, load)

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the `path` of each new file without opening it."""
        files_df = build_file_stream_reader(spark, self.files_per_batch).load(
            self._pattern(spark), "binaryFile", _BINARY_FILE_SCHEMA
        )
        return files_df.select("path")

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Read a micro-batch of at most `files_per_batch` files, inferring the schema from those files only."""
        spark = batch_df.sparkSession
        # Deduplicate paths: if one file name looks like a glob, Spark lists the batch's other files twice.
        paths = sorted(
            {
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
                for row in batch_df.collect()
            }
        )
        if not paths:
            # The files were empty, or have been removed since the batch failed.
            return spark.range(0).drop("id")
        is_folder = files.is_folder(spark, self.path)
        return self._merged(
            spark.read.option("basePath", self.path) if is_folder else spark.read, paths
        )

    def _pattern(self, spark: SparkSession) -> str:
        """Return the path to stream. File streams reject a single file's path, so use an exact-match glob for it."""
        return (
            re.sub(r"([^/]+)$", r"{\1}", self.path)
            if files.is_file(spark, self.path)
            else self.path
        )

    def _merged(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        try:
            return reader.parquet(*paths, mergeSchema=True)
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise ColumnTypeMismatchError(
                f"The files in {self.path} disagree on a column's type. {error.java_exception.getMessage()}"
            ) from error


Source = TableSource | ParquetSource


def align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Select the stored columns in order, filling missing ones with null, followed by any new columns."""
    incoming_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in stored_schema:
        incoming = incoming_fields.pop(field.name.lower(), None)
        if (
            incoming
            and incoming.dataType.simpleString() != field.dataType.simpleString()
        ):
            raise ColumnTypeMismatchError(
                f"Delivery and table disagree: {field.name} is delivered as {incoming.dataType.simpleString()}, but stored "
                f"as {field.dataType.simpleString()}. The batch was not loaded; repair it, or refresh in full."
            )
        columns.append(
            (
                _quoted_col(incoming.name)
                if incoming
                else F.lit(None).cast(field.dataType)
            ).alias(field.name)
        )
    return df.select(
        *columns, *(_quoted_col(field.name) for field in incoming_fields.values())
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
