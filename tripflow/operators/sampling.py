"""Deterministic, hash-based sampling that selects the same rows across task retries and cluster sizes."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import join_null_safe
from tripflow.operators.scans import with_running_aggregates
from tripflow.sources.scratch import materialize

# Oversample each stratum's candidates by at least this many standard deviations above its target size.
SAFETY_DEVIATIONS = 10

_COPIES_PER_CHUNK = 10_000
_DRAWS_PER_BLOCK = 100_000


def stored_row_hash(scan: DataFrame, *values: Column | str) -> Column:
    """Hash `values` together with each row's location in a Parquet table, so exact duplicates hash differently.

    The location uses the file path relative to the table root, because file names repeat across partition
    directories. Moving the table, or renaming a single-file table, does not change the hash.
    """
    paths = [path.split("/") for path in scan.inputFiles()]
    depth = max(map(len, paths), default=0) - len(os.path.commonprefix(paths))
    return F.xxhash64(
        *values,
        F.substring_index("_metadata.file_path", "/", -depth),
        "_metadata.row_index",
    )


def bernoulli_sample(
    scan: DataFrame, one_in: int, columns: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample each row of a Parquet scan independently with probability 1 / `one_in`, without a shuffle.

    The values of `columns` are included in the hash; choose columns that are already being read.
    """
    return scan.filter(
        F.pmod(stored_row_hash(scan, F.lit(seed), *columns), F.lit(one_in)) == 0
    )


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows, and add a `weight` that sums to n per stratum.

    Selects the rows with the smallest random draws, which depend only on the data, not on file layout or order.
    Following Meng (2013), only likely candidates are ranked. If a stratum has too few candidates, which the
    oversampling margin makes extremely unlikely, this falls back to ranking all rows.
    """
    sizes = materialize(rows.groupBy(*strata).agg(F.count("*").alias("_size")))
    quota = F.ceil(F.col("_size") / one_in)
    (sample_size,) = sizes.agg(F.zeroifnull(F.sum(quota))).first()
    with_draws = join_null_safe(_with_random_draws(rows, seed), sizes, strata)
    expected_rank = F.col("_draw") * F.col("_size")

    def take_smallest_draws(candidates: DataFrame) -> DataFrame:
        rank_agg = {"_place": (F.sum, F.lit(1))}
        block = F.floor(expected_rank / _DRAWS_PER_BLOCK)
        ranked = with_running_aggregates(
            materialize(candidates), strata, ["_draw", *rows.columns], rank_agg, block
        )
        selected = ranked.filter(F.col("_place") <= quota)
        return materialize(
            selected.select(*rows.columns, (F.col("_size") / quota).alias("weight"))
        )

    sample = take_smallest_draws(
        with_draws.filter(
            expected_rank <= quota + SAFETY_DEVIATIONS * (F.sqrt(quota) + 10)
        )
    )
    return sample if sample.count() == sample_size else take_smallest_draws(with_draws)


def _with_random_draws(rows: DataFrame, seed: int) -> DataFrame:
    """Add a uniform `_draw` between 0 and 1. Duplicates are numbered first so they are sampled independently."""
    num_copies = F.col("_copies")
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK)))
    )
    # Repartition heavily duplicated rows before exploding them to avoid skew.
    repartitioned = chunks.filter(num_copies > _COPIES_PER_CHUNK).repartition(
        *rows.columns, "_first"
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_CHUNK - 1, num_copies)
    )
    draw = F.xxhash64(F.lit(seed), "_copy", *rows.columns) / 2.0**64 + 0.5
    return (
        chunks.filter(num_copies <= _COPIES_PER_CHUNK)
        .unionByName(repartitioned)
        .withColumn("_copy", F.explode(copy_indices))
        .select(*rows.columns, draw.alias("_draw"))
    )
