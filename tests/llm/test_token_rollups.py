"""Tests that totals maintained from signed deltas match a full recount and that batch commits are idempotent."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same_rows
from corpora import with_conflicting_columns
from tripflow.llm.token_rollups import (
    BatchOrderError,
    TokenRollup,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tripflow.sources.literals import create_small_dataframe


@pytest.fixture
def counts(spark):
    def build_counts(*rows):
        schema = "source string, lang string, tokenizer string, tokens long"
        return with_conflicting_columns(create_small_dataframe(spark, rows, schema))

    return build_counts


def test_applies_inserts_updates_and_deletes(spark, tmp_path, counts):
    rollup = TokenRollup(spark, str(tmp_path))
    web_row = ("web", "en", "v1", 10)
    assert (rollup.last_batch(), rollup.totals().count()) == (-1, 0)
    rollup.commit(
        0,
        build_insert_deltas(
            counts(
                web_row,
                web_row,
                ("web", "en", "v2", 7),
                (None, None, "v1", None),
                ("a", "de", "v1", 3),
            )
        ),
    )
    rollup.commit(
        1,
        build_update_deltas(
            counts(web_row, ("a", "de", "v1", 3)),
            counts(("web", "en", "v1", 4), ("a", "fr", "v1", 3)),
        ),
    )
    rollup.commit(2, build_delete_deltas(counts(("web", "en", "v2", 7))))
    rollup.commit(3, with_conflicting_columns(build_insert_deltas(counts())))
    reopened = TokenRollup(spark, str(tmp_path))
    assert reopened.last_batch() == 3
    assert_same_rows(
        reopened.totals(),
        [("web", "en", "v1", 2, 14), (None, None, "v1", 1, 0), ("a", "fr", "v1", 1, 3)],
    )
    assert reopened.totals(0).agg(F.sum("tokens")).first()[0] == 30


def test_replayed_failed_and_out_of_order_batches_leave_totals_unchanged(
    spark, tmp_path, counts
):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 10)))
    assert [rollup.commit(0, deltas_df), rollup.commit(0, deltas_df)] == [True, False]
    with pytest.raises(PySparkException):
        rollup.commit(
            1, deltas_df.withColumn("tokens", F.raise_error(F.lit("lost")).cast("long"))
        )
    # Simulate an attempt that wrote its rows but failed before writing the commit marker.
    deltas_df.write.parquet(str(tmp_path / "batch-1" / "a_stopped_attempt"))
    with pytest.raises(BatchOrderError):
        rollup.commit(2, deltas_df)
    assert_same_rows(rollup.totals(), [("web", "en", "v1", 1, 10)])
    assert [
        rollup.commit(1, deltas_df),
        rollup.commit(0, deltas_df),
        rollup.commit(1, deltas_df),
    ] == [True, False, False]
    assert_same_rows(rollup.totals(), [("web", "en", "v1", 2, 20)])
