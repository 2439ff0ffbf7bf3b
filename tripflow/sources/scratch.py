"""Scratch space on storage shared by all executors, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cleans up the working folders of the active `materialize_result` call, if any.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return context.getCheckpointDir()


def generate_unique_name(purpose: str) -> str:
    """Generate a name that is unique across runs and valid as a folder or catalog schema name."""
    return f"tripflow_{purpose}_{uuid.uuid4().hex[:12]}"


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(purpose)}"


def create_working_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `materialize_result` ends, or else on application exit."""
    folder = _get_temporary_folder(spark)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(files.remove_temporary_folder, spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a folder from `create_working_folder` and read them back.

    This truncates lineage in iterative jobs and avoids a second scan when a result is reused. Unlike
    `checkpoint()`, it also gives Spark accurate size statistics, so a join broadcasts the result only if it is small.
    """
    return _write_and_read_back(rows, create_working_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate working folders it created."""
    folder = create_working_folder(spark)
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        return _write_and_read_back(compute(), folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits, so they do not accumulate across batches."""
    folder = _get_temporary_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        files.remove_temporary_folder(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse until the block exits. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_temporary_folder(spark: SparkSession) -> str:
    folder = generate_scratch_path(spark, "step")
    files.make_temporary_folder(spark, folder)
    return folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
