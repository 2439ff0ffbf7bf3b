"""File utilities that work on any Hadoop-compatible file system available to Spark."""

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import SparkSession

_SCHEME_AND_HOST_PATTERN = re.compile(r"(?:[A-Za-z][\w+.-]*:)?(?://[^/]*)?")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    file_system, path_class = _get_file_system(
        spark, _SCHEME_AND_HOST_PATTERN.match(path)[0]
    )
    return file_system, path_class(path)


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, scheme_and_host: str):
    """Return the Hadoop FileSystem and the Path class.

    Cached because the lookup copies the whole Hadoop configuration, which is far slower than most file operations.
    """
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class(f"{scheme_and_host}/").getFileSystem(hadoop_conf), path_class


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small metadata folder. Return an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names that start with `prefix`. Return an empty list if the folder is missing.

    Intended for a few matches in a potentially large folder. `prefix` must not contain glob characters.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    ]


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a Hive-style `column=value` partition folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("*=*")
    return any(
        status.isDirectory()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )


def iter_parquet_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the Parquet file paths in a folder and its partitions, listing one partition at a time."""
    for name in children(spark, folder):
        if name.endswith(".parquet"):
            yield f"{folder}/{name}"
        elif "=" in name:
            yield from iter_parquet_files(spark, f"{folder}/{name}")


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is missing or empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return not (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a temporary folder now. Fail unless this application created it with `make_temporary_folder`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.cancelDeleteOnExit(hadoop_path):
        raise PermissionError(f"{path} is not a temporary folder of this application.")
    file_system.delete(hadoop_path, True)


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a single file. The caller must ensure that this application created it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, False)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within the same file system. Fail if `new_path` already exists."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {path} to {new_path}.")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fail if `path` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_new_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Like `write_new_file`, but write to a temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_new_file(spark, temp_path, content)
    move(spark, temp_path, path)
