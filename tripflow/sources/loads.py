"""Incrementally loaded tables whose files can be rewritten without invalidating stream checkpoints.

Each table is a plain Parquet folder partitioned by load, so catalog and path-based reads return the same rows.
A journal records each committed load. Streams track that journal rather than data file names, and each row
stores its original load ID, so a row that is rewritten to another file is never reprocessed as new.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.sources import files, ownership
from tripflow.sources.inputs import (
    FILES_PER_BATCH,
    ColumnTypeMismatchError,
    build_file_stream_reader,
    align_to_stored_schema,
)
from tripflow.sources.journals import Journal, build_entry_glob
from tripflow.sources.tables import Table

# Metadata columns hidden from the catalog schema. The origin packs the load ID into the upper 32 bits and the task
# that first wrote the row into the lower 32. A partition holds its own load and, after compaction, earlier ones.
ORIGIN, PARTITION = "_origin", "last_load"
METADATA_COLUMNS = (ORIGIN, PARTITION)

_TASK_BITS = 32


@dataclass(frozen=True)
class LoadTable(Table):
    """A table that a single stream appends to. Overwriting it turns it back into a regular table."""

    @property
    def loads(self) -> Journal:
        """The commit log, with one entry per load holding its ID and the table schema as of that load."""
        return Journal(self.spark, f"{self.folder}/loads")

    def is_streamed(self) -> bool:
        """Return whether the data was loaded incrementally and has not been overwritten or lost since."""
        return files.exists(self.spark, f"{self.location}/_streamed")

    def is_rebuilt(self) -> bool:
        """Return whether the table contains data that was not appended by a stream."""
        return not self.is_streamed() and self.is_written()

    def stored_schema(self) -> StructType:
        """Return the schema as of the last load, which is available without opening any data files."""
        if self.is_streamed() and (entry := self.loads.latest()):
            return StructType.fromJson(json.loads(entry)["columns"])
        return _drop_metadata_fields(super().stored_schema())

    def declare(self, schema: StructType) -> None:
        """Register the table in the catalog, excluding its metadata columns."""
        super().declare(_drop_metadata_fields(schema))

    def add_load(self, load_id: int, df: DataFrame) -> None:
        """Commit `df` as the next load, overwriting any earlier attempt. `df` must have the origin column."""
        if load_id:
            df = align_to_stored_schema(df, self.stored_schema())
        else:
            files.touch(self.spark, f"{self.location}/_streamed")
        df.write.parquet(self._partition(load_id), "overwrite")
        ownership.register_write(self.spark, self._partition(load_id))
        self.loads.append(
            json.dumps(
                {
                    "load": load_id,
                    "columns": _drop_metadata_fields(df.schema)
                    .toNullable()
                    .jsonValue(),
                }
            )
        )

    def stored(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read all committed loads, or only the given partitions, including the metadata columns."""
        if partitions is None:
            return self._read([self.location]).filter(
                F.col(PARTITION) <= self.loads.last()
            )
        return self._read(
            [
                path
                for path in map(self._partition, partitions)
                if files.exists(self.spark, path)
            ]
        )

    def stream(self, after_load_id: int = -1) -> DataFrame:
        """Stream the rows of the loads committed so far, emitting each load once per checkpoint.

        A consumer that has caught up to `after_load_id` can pass it to skip partitions up to and including that one.
        """
        last_load_id = self.loads.last()
        files.make_folder(self.spark, self.loads.folder)
        # Loads committed after the partitions are listed must be deferred to the next run.
        journal_reader = build_file_stream_reader(self.spark).option(
            "pathGlobFilter", build_entry_glob(last_load_id)
        )
        commits_df = journal_reader.json(self.loads.folder, "load long").toDF(
            "_announced"
        )
        stored_df = self.stored(
            range(after_load_id + 1, last_load_id + 1) if after_load_id >= 0 else None
        )
        join_condition = F.shiftright(ORIGIN, _TASK_BITS) == F.col("_announced")
        return stored_df.join(F.broadcast(commits_df), join_condition).drop(
            "_announced", *METADATA_COLUMNS
        )

    def data_files(self) -> DataFrame:
        """List each data file's table-relative path (`file`), `size` and partition without opening it."""
        files_df = self.spark.read.load(
            self.location,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        relative_path = F.substring_index("path", "/", -2)
        partition = F.regexp_extract(relative_path, r"=(\d+)/", 1).try_cast("long")
        return files_df.select(
            relative_path.alias("file"),
            F.col("length").alias("size"),
            partition.alias(PARTITION),
        )

    def rows_in(self, files_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows of each `file` in `files_df`, reading at most `FILES_PER_BATCH` files per DataFrame."""
        paths = (f"{self.location}/{row.file}" for row in files_df.toLocalIterator())
        while batch_paths := list(islice(paths, FILES_PER_BATCH)):
            yield self._read(batch_paths)

    def replace_files(
        self, old_files_df: DataFrame, replacement_dfs: Iterable[DataFrame]
    ) -> None:
        """Replace each `file` in `old_files_df` with the rows of `replacement_dfs`, which need both metadata columns.

        The new rows are staged first, and the table is unchanged until the journal marks staging as complete.
        """
        self.finish_replacement()
        staging_folder = self.new_aside_folder()
        for index, df in enumerate(replacement_dfs):
            folder = f"{staging_folder}/new/write={index}"
            align_to_stored_schema(df, self.stored_schema()).write.parquet(
                folder, partitionBy=PARTITION
            )
            ownership.register_write(self.spark, folder)
        old_files_df.select("file").write.text(f"{staging_folder}/replaced")
        self._replacements.append(staging_folder.rpartition("/")[2])
        self.finish_replacement()

    def finish_replacement(self) -> None:
        """Apply a fully staged replacement if one is pending, including one interrupted by a crash.

        Replaced files written by this run are deleted. All others are kept in the staging folder.
        """
        if not (staging_name := self._replacements.latest()):
            return
        spark = self.spark
        staging_folder = f"{self.folder}/{staging_name}"
        for (relative_path,) in spark.read.text(
            f"{staging_folder}/replaced"
        ).toLocalIterator():
            if files.exists(spark, f"{self.location}/{relative_path}"):
                files.move(
                    spark,
                    f"{self.location}/{relative_path}",
                    f"{staging_folder}/old/{relative_path}",
                )
        for path in files.iter_parquet_files(spark, f"{staging_folder}/new"):
            files.move(spark, path, "/".join([self.location, *path.split("/")[-2:]]))
        # Move empty partitions out of the table, or every scan would keep listing them.
        for partition in files.list_names_with_prefix(spark, self.location, PARTITION):
            if not any(files.iter_parquet_files(spark, f"{self.location}/{partition}")):
                files.move(
                    spark,
                    f"{self.location}/{partition}",
                    f"{staging_folder}/empty/{partition}",
                )
        self._replacements.append("")
        self.declare(self.stored_schema())
        ownership.remove_owned_files(spark, f"{staging_folder}/old")

    @property
    def _replacements(self) -> Journal:
        """The replacement log. Its latest entry is the staging folder name during a swap, and empty afterwards."""
        return Journal(self.spark, f"{self.folder}/replacements")

    def _partition(self, load_id: int) -> str:
        return f"{self.location}/{PARTITION}={load_id}"

    def _read(self, paths: list[str]) -> DataFrame:
        data_schema = self.stored_schema() if self.loads.has(0) else self.read().schema
        schema = (
            StructType(list(data_schema)).add(ORIGIN, "long").add(PARTITION, "long")
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )


@dataclass(frozen=True)
class LoadSource:
    """A source backed by a `LoadTable` that feeds a downstream table one micro-batch per load."""

    table: LoadTable

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all of the table's current rows."""
        return self.table.read()

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream load IDs as the loads are committed."""
        files.make_folder(spark, self.table.loads.folder)
        return build_file_stream_reader(spark, files_per_batch=1).json(
            self.table.loads.folder, "load long"
        )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Read a load's rows, including the origin column. Its partition must not have been merged with others yet."""
        return self.table.stored(row.load for row in batch_df.collect()).drop(PARTITION)


def with_origin(df: DataFrame, load_id: int) -> DataFrame:
    """Add the origin column to incoming rows so they can be written as a load."""
    if reserved_columns := [
        name for name in df.columns if name.lower() in METADATA_COLUMNS
    ]:
        raise ColumnTypeMismatchError(
            f"The column name {reserved_columns[0]} is reserved. The batch was not loaded; rename it."
        )
    return df.withColumn(
        ORIGIN, F.spark_partition_id().cast("long") + (load_id << _TASK_BITS)
    )


def get_data_file_column(stored_df: DataFrame) -> Column:
    """Return a `file` column with each stored row's data file path, in the same format as `data_files`."""
    file_name = stored_df.metadataColumn("_metadata")["file_name"]
    return F.concat(
        F.lit(f"{PARTITION}="), F.col(PARTITION).cast("string"), F.lit("/"), file_name
    ).alias("file")


def _drop_metadata_fields(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name not in METADATA_COLUMNS])
