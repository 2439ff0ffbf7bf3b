"""Deduplicate redelivered trips and select the latest back-office corrections.

The latest version is always selected as the maximum of a struct. This needs no window, so a trip id with
millions of rows is partially aggregated before the shuffle, and ties are broken deterministically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import TRIP_COLUMNS

UPSERT = "upsert"
DELETE = "delete"

# Corrections are applied in this order.
CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = (*CHANGE_ORDER, "change_type", *TRIP_COLUMNS)

# Trip ids are assigned at load time, so one delivery spans only a few blocks of consecutive ids.
IDS_PER_BLOCK = 10_000_000
MAX_BLOCKS = 4096


def trip_block(ids_per_block: int = IDS_PER_BLOCK) -> Column:
    """Return a trip's partition key for tables that are looked up by id.

    Block numbers wrap at `MAX_BLOCKS`; otherwise, widely scattered ids would each get their own partition.
    """
    return F.pmod(F.floor(F.col("trip_id") / ids_per_block), F.lit(MAX_BLOCKS)).cast(
        "int"
    )


def get_latest_deliveries(raw: DataFrame) -> DataFrame:
    """Return the most recently received row for each trip id, with the number of `deliveries` of that id.

    Ties on `received_at` are broken by comparing the remaining columns in order and keeping the greatest row.
    """
    other_cols = [
        name for name in raw.columns if name not in ("trip_id", "received_at")
    ]
    latest = raw.groupBy("trip_id").agg(
        F.max(F.struct("received_at", *other_cols)).alias("_row"),
        F.count("*").alias("deliveries"),
    )
    return latest.select("trip_id", "_row.*", "deliveries").select(
        *raw.columns, "deliveries"
    )


def effective_changes(corrections: DataFrame) -> DataFrame:
    """Keep only upserts and deletes, dropping review requests and rows without a change type."""
    return corrections.filter(F.col("change_type").isin(UPSERT, DELETE))


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each corrected trip, regardless of arrival order."""
    last = (
        effective_changes(corrections)
        .groupBy("trip_id")
        .agg(F.max(F.struct(*CHANGE_COLUMNS)).alias("_last"))
    )
    return last.select("trip_id", "_last.*")
