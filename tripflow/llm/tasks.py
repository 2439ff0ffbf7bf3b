"""Helpers for running NumPy and Arrow code in Spark tasks and materializing intermediate results."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import setting
from tripflow.sources import files
from tripflow.sources.scratch import (
    materialize,
    materialize_result,
    materialized,
    generate_scratch_path,
)

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _ship_package(rows.sparkSession)

    def wrapper(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    return rows.mapInArrow(wrapper, schema)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    _ship_package(rows.sparkSession)

    def wrapper(group: pa.Table) -> pa.Table:
        with _release_memory_on_exit():
            return func(group)

    return rows.groupBy(keys).applyInArrow(wrapper, schema)


def apply_arrow_udf(
    rows: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Return a column that applies `func` as an Arrow UDF to the input columns of `rows`."""
    _ship_package(rows.sparkSession)

    def wrapper(*arrays: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            return func(*arrays)

    # Mark the UDF as nondeterministic, or Spark re-evaluates it for each filter on its result.
    return F.arrow_udf(wrapper, return_type).asNondeterministic()(*inputs)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and immediately clean up the upstream shuffle files."""
    with _low_footprint_conf(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame like `stored`, and delete its files when the context exits."""
    with _low_footprint_conf(rows.sparkSession), materialized(rows) as table:
        yield table


def stored_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables, which are no longer needed."""
    with _low_footprint_conf(spark):
        return materialize_result(spark, compute)


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a DataFrame transformation in `stored_result` so that only its result remains on disk."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        return stored_result(rows.sparkSession, lambda: step(rows, *args, **kwargs))

    return wrapper


@contextmanager
def shared_for_now(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size, and destroy the broadcast when the context exits."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_by_bytes(
    texts: pa.Array, target_bytes: int, overhead: int = 0
) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each, keeping texts whole and counting `overhead` bytes per text."""
    chunk_ids = (
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead
    ).cumsum() // target_bytes
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
        )
    )


def make_record_batch(**columns: Iterable) -> pa.RecordBatch:
    """Build an Arrow record batch from named columns."""
    return pa.RecordBatch.from_pydict(columns)


def to_record_batches(
    records: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Batches:
    """Convert tuples to Arrow record batches, buffering at most `batch_size` records at a time."""
    buffer: list[tuple] = []
    for record in records:
        buffer.append(record)
        if len(buffer) == batch_size:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def iter_records(batches: Batches, chunk_size: int = 1024) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting `chunk_size` at a time. The batches must not contain nulls."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *map(_to_pylist, batch.slice(start, chunk_size).columns), strict=True
            )


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named NumPy arrays into a single binary value."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(content: bytes) -> dict[str, np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    with np.load(io.BytesIO(content)) as arrays:
        return dict(arrays)


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files early and keep Arrow batches small, as the JVM and Python each hold several off-heap copies."""
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "8m"
    ):
        yield


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused memory on exit. Idle workers otherwise retain their peak memory, and executors have several per core."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is much faster than `to_pylist`."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = _to_pylist(column.flatten())
    end_offsets = column.value_lengths().to_numpy().cumsum().tolist()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so they do not need it installed."""
    sc = spark.sparkContext
    # If the package is not a directory, it was passed with `--py-files` and the workers already have it.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    folder = generate_scratch_path(spark, "code")
    files.make_temporary_folder(spark, folder)
    path = files.qualify_path(spark, f"{folder}/{folder.rpartition('/')[2]}.zip")
    files.write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
