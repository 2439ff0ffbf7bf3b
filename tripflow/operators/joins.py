"""Null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is treated as a hot key.
HOT_KEY_ROWS = 50_000
# Salt only the largest keys to bound the hot key list. Any other key has under a thousandth of the rows.
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
# Salts are hash-partitioned, so some tasks get several. Over-provision by this factor to balance the load.
_SPARE_SALTS = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe key equality. Supports inner and left joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
    how: str = "inner",
    both_sides: bool = False,
) -> DataFrame:
    """Inner- or left-join two large tables, salting the hot keys in `rows`.

    `sizes` has each key's `count` in `rows`; if omitted, counts are estimated from a sample. Spark detects skew
    by compressed size, so it misses keys whose rows are nearly identical. The salt is derived from a row's values
    and source partition, both of which are stable across task retries, and matching lookup rows are replicated
    for every salt. With `both_sides`, an inner join also salts the hot keys in `lookup`.
    """
    key = F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in keys))
    row_salts = _salt_count(
        _estimate_key_counts(rows, keys) if sizes is None else sizes, key
    )
    lookup_salts = (
        _salt_count(_estimate_key_counts(lookup, keys), key)
        if both_sides and how == "inner"
        else None
    )
    salt_cols = []
    if row_salts is not None:
        rows, lookup = _apply_salt(rows, lookup, row_salts, "_salt")
        salt_cols.append("_salt")
    if lookup_salts is not None:
        lookup, rows = _apply_salt(lookup, rows, lookup_salts, "_lookup_salt")
        salt_cols.append("_lookup_salt")
    return rows.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("count"))
    )


def _salt_count(sizes: DataFrame, key: Column) -> Column | None:
    """Return the number of salts for each row's key (1 unless it is hot), or None if there are no hot keys."""
    hot_keys = (
        sizes.filter(F.col("count") > HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    target_salts = F.ceil(F.col("count") / HOT_KEY_ROWS) * _SPARE_SALTS
    salts = dict(
        hot_keys.select(key, F.least(target_salts, F.lit(MAX_SALTS))).collect()
    )
    if not salts:
        return None
    return F.when(
        key.isin(*salts),
        F.map_from_arrays(F.lit(list(salts)), F.lit(list(salts.values())))[key],
    ).otherwise(1)


def _apply_salt(
    skewed: DataFrame, lookup: DataFrame, num_salts: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    salt = F.when(
        num_salts > 1,
        (F.pmod(F.xxhash64("*"), num_salts) + F.spark_partition_id()) % num_salts,
    ).otherwise(0)
    return skewed.withColumn(name, salt), lookup.withColumn(
        name, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
