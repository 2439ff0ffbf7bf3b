"""Merge deliveries into a partitioned table, rewriting only the affected partitions.

Parquet has no transactions, and overwriting a partition deletes its old files. Merged partitions are
therefore staged first, and a marker file records this. If a run fails while publishing, the next run
completes it, and a delivery that has a marker is never merged again. Markers are stored in the staging
directory, so the next merge overwrites them too. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import join_null_safe
from tripflow.sources import files
from tripflow.sources.scratch import materialized
from tripflow.sources.tables import Table

# Takes the existing and incoming rows, and returns the merged rows that replace both.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Marker prefix for unnamed deliveries. Names are URL-encoded, so they can never contain it.
_TRANSIENT_PREFIX = "+"
_RANGES_PER_SCAN = 64


def merge(
    table: Table,
    changes: DataFrame,
    combine: CombineFn,
    delivery: str | int | None = None,
) -> None:
    """Overwrite each partition present in `changes` with the output of `combine`, which must not leave it empty.

    The first delivery to an empty table is written as is. Pass a `delivery` id unless `combine` is idempotent.
    A string id is recorded permanently. A streaming batch id is recorded only until the next merge, since only
    the last batch can be replayed.
    """
    if isinstance(delivery, str):
        marker = quote(delivery, safe="")
    else:
        marker = (
            f"{_TRANSIENT_PREFIX}{uuid.uuid4().hex if delivery is None else delivery}"
        )
    publish_staged(table)
    if marker in _list_markers(table, "published") or files.exists(
        table.spark, _published_marker_path(table, marker)
    ):
        return
    if not is_loaded(table):
        _write_marker(table, "loading", marker)
        table.overwrite(table.clustered(changes))
        _write_marker(table, "published", marker)
    else:
        table.register(changes.schema)
        with materialized(table.clustered(changes)) as incoming:
            affected_partitions = [
                row[0] for row in incoming.select(table.partition).distinct().collect()
            ]
            existing = table.read().filter(
                F.col(table.partition).isin(affected_partitions)
            )
            combine(existing, incoming).write.mode("overwrite").parquet(
                _staging_path(table)
            )
        _write_marker(table, "staged", marker)
    publish_staged(table)


def publish_staged(table: Table) -> None:
    """Publish any pending staged partitions, and write a permanent marker for named deliveries."""
    for marker in _list_markers(table, "staged") - _list_markers(table, "published"):
        table.overwrite_partitions(table.spark.read.parquet(_staging_path(table)))
        _write_marker(table, "published", marker)
    for marker in _list_markers(table, "published"):
        if not marker.startswith(_TRANSIENT_PREFIX):
            files.touch(table.spark, _published_marker_path(table, marker))


def is_loaded(table: Table) -> bool:
    """Return whether the table's initial load has completed."""
    return bool(_list_markers(table, "published")) or (
        table.is_written() and not _list_markers(table, "loading")
    )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    resolve: CombineFn | None = None,
    delivery: str | int | None = None,
) -> None:
    """Upsert `changes` by key. An existing row must be in the same partition as the change that replaces it.

    Incoming rows overwrite matching rows unless `resolve` is given to handle the conflict. Unmatched rows are
    copied without a shuffle as long as the changes are small enough for Spark to broadcast.
    """

    def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        unchanged = join_null_safe(existing, incoming, keys, "left_anti")
        if resolve:
            incoming = table.clustered(
                resolve(join_null_safe(existing, incoming, keys, "left_semi"), incoming)
            )
        return unchanged.unionByName(incoming)

    merge(table, changes, combine, delivery)


def append_missing(table: Table, rows: DataFrame, key: str) -> None:
    """Append the distinct rows that are not already in the table. Idempotent, even after a partial write.

    Reads only the affected partitions, and within them only the row groups near the incoming values of `key`,
    which must be a non-null integer column.
    """
    if not table.is_written():
        table.append(table.clustered(rows.distinct()))
        return
    table.register(rows.schema)
    with materialized(rows.distinct()) as incoming:
        key_stats = (
            incoming.groupBy(table.partition).agg(F.min(key), F.max(key)).collect()
        )
        filters = [
            F.col(key).between(*bounds)
            for bounds in covering_ranges([row[1:] for row in key_stats])
        ]
        predicate = F.col(table.partition).isin([row[0] for row in key_stats]) & reduce(
            or_, filters, F.lit(False)
        )
        duplicates = join_null_safe(
            table.read().filter(predicate), incoming, rows.columns, "left_semi"
        )
        table.append(
            table.clustered(
                join_null_safe(incoming, duplicates, rows.columns, "left_anti")
            )
        )


def covering_ranges(
    ranges: Sequence[tuple[int, int]], max_ranges: int = _RANGES_PER_SCAN
) -> list[tuple[int, int]]:
    """Merge `ranges` into at most `max_ranges` covering ranges, splitting at the widest gaps."""
    if not ranges:
        return []
    lows, highs = zip(*sorted(ranges), strict=True)
    running_max = list(accumulate(highs, max))
    widest_gaps = sorted(
        range(1, len(lows)), key=lambda index: running_max[index - 1] - lows[index]
    )[: max_ranges - 1]
    split_points = sorted(
        index for index in widest_gaps if lows[index] > running_max[index - 1]
    )
    return [
        (lows[start], running_max[end - 1])
        for start, end in pairwise([0, *split_points, len(lows)])
    ]


def _write_marker(table: Table, state: str, name: str) -> None:
    files.touch(table.spark, f"{_staging_path(table)}/_{state}-{name}")


def _list_markers(table: Table, state: str) -> set[str]:
    prefix = f"_{state}-"
    return {
        name.removeprefix(prefix)
        for name in files.list_names_with_prefix(
            table.spark, _staging_path(table), prefix
        )
    }


def _published_marker_path(table: Table, name: str) -> str:
    return f"{table.folder}/deliveries/published-{name}"


def _staging_path(table: Table) -> str:
    return f"{table.folder}/staging"
