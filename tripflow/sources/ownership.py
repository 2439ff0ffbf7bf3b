"""Track the data files written by the current run. These are the only data files the library deletes."""

import re

from pyspark.sql import SparkSession

from tripflow.sources import files

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")
_own: set[str] = set()


def register_write(spark: SparkSession, folder: str) -> None:
    """Record the ID of the write that just produced all the Parquet files in `folder`."""
    _own.update(
        _WRITE_ID_PATTERN.findall(next(files.iter_parquet_files(spark, folder), ""))
    )


def remove_owned_files(spark: SparkSession, folder: str) -> None:
    """Delete only the Parquet files in `folder` that were written by the current run."""
    for path in files.iter_parquet_files(spark, folder):
        if _own.intersection(_WRITE_ID_PATTERN.findall(path)):
            files.remove_file(spark, path)
