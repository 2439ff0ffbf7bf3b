"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

Each delta adds or subtracts document and token counts, so a batch's cost depends on its deltas and the corpus is
never rescanned. Each batch writes the new totals to its own folder, followed by a commit marker. Nothing is
overwritten: interrupted attempts are never read, and replayed batches are detected and skipped.
"""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources import files
from tripflow.sources.literals import create_small_dataframe
from tripflow.sources.scratch import generate_unique_name

ROLLUP_KEYS = ["source", "lang", "tokenizer"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)


class BatchOrderError(ValueError):
    """Raised when a batch is committed before its predecessor, or read before it is committed."""


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted rows of `source`, `lang`, `tokenizer` and `tokens`. Null counts become 0."""
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted rows, reversing `build_insert_deltas`."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace the `before` rows with the `after` rows, which may differ in counts, keys or both."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under one folder. Batch ids are consecutive and start at 0, as in a streaming query."""

    spark: SparkSession
    folder: str

    def commit(self, batch_id: int, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False without reading them if the batch is already committed.

        Null is a valid key, and every row counts, including duplicates. Groups with zero documents and zero
        tokens are dropped; deleting rows that were never inserted produces negative totals. Empty batches are
        committed normally, and only the key and count columns are read.
        """
        if self._committed(batch_id):
            return False
        sums = [F.sum(name).alias(name) for name in ("documents", "tokens")]
        previous_totals = self.totals(batch_id - 1)
        totals = (
            previous_totals.union(deltas.select(previous_totals.columns))
            .groupBy(ROLLUP_KEYS)
            .agg(*sums)
        )
        attempt_path = (
            f"{self._batch_folder(batch_id)}/{generate_unique_name('attempt')}"
        )
        totals.filter("documents != 0 OR tokens != 0").write.parquet(attempt_path)
        files.touch(self.spark, f"{attempt_path}/_committed")
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return `documents` and `tokens` per key as of a batch (default: the latest). Empty before the first batch."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        if batch_id == -1:
            return create_small_dataframe(self.spark, [], TOTALS_SCHEMA)
        if not (attempt_path := self._committed(batch_id)):
            raise BatchOrderError(
                f"Batch {batch_id} has not been committed to {self.folder}."
            )
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(attempt_path)

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none. Uses binary search to avoid listing all batches."""
        upper_bound = 1
        while self._committed(upper_bound - 1):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                key=lambda batch_id: not self._committed(batch_id),
            )
            - 1
        )

    def _committed(self, batch_id: int) -> str | None:
        folder = self._batch_folder(batch_id)
        attempt_paths = (
            f"{folder}/{name}" for name in sorted(files.children(self.spark, folder))
        )
        return next(
            (
                path
                for path in attempt_paths
                if files.exists(self.spark, f"{path}/_committed")
            ),
            None,
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder.rstrip('/')}/batch-{batch_id}"


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(key).cast("string").alias(key) for key in ROLLUP_KEYS),
        F.lit(sign).cast("long").alias("documents"),
        (sign * F.coalesce(F.col("tokens").cast("long"), F.lit(0))).alias("tokens"),
    )
