"""Run `availableNow` streaming queries, with each checkpoint stored alongside its target table.

A table and its checkpoint must stay in sync. If the checkpoint is lost, batch IDs restart from zero and the
sink skips the IDs it has already seen. If the table data is lost, committed batches are never replayed.
Spark reports neither case, so both are checked here before a stream starts.
"""

import logging
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.sources import files
from tripflow.sources.inputs import ColumnTypeMismatchError, Source
from tripflow.sources.loads import LoadSource, LoadTable
from tripflow.sources.tables import Table

_log = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """Raised when a table's data is inconsistent with its streaming checkpoint."""

    def __init__(self, table: Table):
        super().__init__(
            f"The rows of {table.name} in {table.location} do not match its progress in {table.progress}. "
            "Restore the two together, or reload the table with a full refresh."
        )


def append_stream(
    source: Source | LoadSource,
    table: LoadTable,
    transform: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Append `transform(df, batch_id)` exactly once per new micro-batch. New columns are added to the table schema."""
    spark, schema_errors = table.spark, []
    last_load_id = table.loads.last() if table.is_streamed() else -1
    # Each batch is recorded in the offset log, then the load journal, then the commit log, so this order must hold.
    logs_consistent = _get_last_started_batch_id(table) >= last_load_id >= last_batch(
        table
    ) and not table.loads.has(last_load_id + 1)
    if table.is_rebuilt() or not logs_consistent:
        raise CheckpointMismatchError(table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_id > last_load_id:
                table.add_load(batch_id, transform(source.rows_of(batch_df), batch_id))
        except ColumnTypeMismatchError as schema_error:
            schema_errors.append(schema_error)
            raise

    if last_load_id < 0:
        table.free_name()
    try:
        process_batches(source.arrivals(spark), table, write_batch)
    except StreamingQueryException as query_error:
        raise schema_errors[0] if schema_errors else query_error from None
    table.declare(
        table.stored_schema()
        if table.loads.has(0)
        else transform(source.read(spark), 0).schema
    )


def process_batches(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each new micro-batch and its ID. The last batch is replayed after a crash."""
    _await_query(
        _build_available_now_writer(stream_df, table)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start(),
        table,
    )


def prepare_sink_table(table: Table, df: DataFrame) -> None:
    """Validate a table written only by `process_batches` against its checkpoint, then register it in the catalog."""
    is_consistent = (
        _get_last_started_batch_id(table) >= 0
        if table.is_written()
        else last_batch(table) < 0
    )
    if not is_consistent:
        raise CheckpointMismatchError(table)
    table.declare(df.schema)


def last_batch(table: Table) -> int:
    """Return the ID of the last batch committed by the table's stream, or -1 if there is none."""
    return _get_last_logged_batch_id(table, f"{table.progress}/commits")


def _get_last_started_batch_id(table: Table) -> int:
    return _get_last_logged_batch_id(table, f"{table.progress}/offsets")


def _get_last_logged_batch_id(table: Table, log_folder: str) -> int:
    return max(
        (
            int(name)
            for name in files.children(table.spark, log_folder)
            if name.isdigit()
        ),
        default=-1,
    )


def _build_available_now_writer(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", table.progress).trigger(
        availableNow=True
    )


def _await_query(query: StreamingQuery, table: Table) -> None:
    """Wait for the query to finish. Stop it if the wait is interrupted, so it does not keep running in the background."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    _log.info("%s has caught up.", table.name)
