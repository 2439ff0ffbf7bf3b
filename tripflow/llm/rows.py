"""Helpers for passing input rows through an operator, regardless of column names or duplicates.

Operators compute decisions on narrow rows. `join_decisions` and `split_by_bloom_filter` apply them to the wide
rows with minimal shuffling.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tasks import shuffle_partitions, stored
from tripflow.sources.scratch import generate_unique_name, create_working_folder

# Identifies a document. `version` is a hash of the text that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc_id", "version"]
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 1 << 20

_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
# A page holds up to 2**16 consecutive rows from one partition.
_PAGE_BITS = 16


def wrap_with_document_key(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `version`, with the original columns in a `row` struct."""
    return documents.select(*document_key_columns(), F.struct("*").alias("row"))


def document_key_columns() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`. `version` is a 128-bit hash, or null if the text is null."""
    digest = F.substring(F.unhex(F.sha2(F.col("text").cast("string"), 256)), 1, 16)
    return [F.col("doc_id").cast("long").alias("doc_id"), digest.alias("version")]


def numbered(rows: DataFrame) -> DataFrame:
    """Materialize the rows as `row` structs with a unique `row_id`, for use with `join_decisions`.

    The table is bucketed by `page`. Each page comes from one task, so neither the write nor the join shuffles the rows.
    """
    spark = rows.sparkSession
    table_name = generate_unique_name("numbered")
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows_with_ids = rows.select(
        F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
    )
    writer = rows_with_ids.withColumn(
        "page", F.shiftright("row_id", _PAGE_BITS)
    ).write.bucketBy(num_buckets, "page")
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_working_folder(spark)}/rows",
        compression="zstd",
    )
    table = spark.table(table_name)
    # Bucketing metadata must come from the catalog, but the DataFrame retains it. The table is external, so its files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def join_decisions(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each `row` of a `numbered` table to its `decision`. Requires exactly one decision per `row_id`."""
    sorted_decisions = F.sort_array(F.collect_list(F.struct("row_id", "decision")))[
        "decision"
    ]
    pages = stored(
        decisions.groupBy(F.shiftright("row_id", _PAGE_BITS).alias("page")).agg(
            sorted_decisions.alias("decisions")
        )
    )
    row_decision = F.col("decisions")[(F.col("row_id") % (1 << _PAGE_BITS)).cast("int")]
    return rows.join(pages.hint("shuffle_hash"), "page").select(
        "row", row_decision.alias("decision")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the columns of the materialized `keys`.

    The Bloom filter needs no shuffle of the rows, and only the possible matches need joining. Matching is null-safe.
    Above roughly ten million keys the filter saturates and its false positive rate increases.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, FILTER_WORDS)
    key_hash = F.col("_hash")
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_six_bits(key_hash, n)
        )
        for n in range(_BITS_PER_KEY)
    )
    probe_columns = {
        "_word": word_index,
        "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    build_side, probe_side = (
        df.withColumn("_hash", F.xxhash64(*keys.columns)).withColumns(probe_columns)
        for df in (keys, rows)
    )

    bloom_filter = stored(
        build_side.groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    )
    probed = probe_side.join(F.broadcast(bloom_filter), "_word", "left")
    is_hit = F.col("_bits").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
    return probed.filter(is_hit).select(rows.columns), probed.filter(~is_hit).select(
        rows.columns
    )


def with_tiebreak_text(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set `text` to null where it is not needed as a tiebreaker when sorting by `keys`.

    It is needed where rows with the same keys differ in `content`, a hash that includes the text.
    """
    key_groups = rows.groupBy(keys).agg(
        (F.min(F.xxhash64("content")) < F.max(F.xxhash64("content"))).alias("differ")
    )
    candidates, unmatched = split_by_bloom_filter(
        rows, stored(key_groups.filter("differ").select(keys))
    )
    return candidates.unionByName(unmatched.drop("text"), allowMissingColumns=True)


def deduplicate_by_key(rows: DataFrame, keys: list[str] = DOCUMENT_KEY) -> DataFrame:
    """Keep one row per key. Each task deduplicates locally before the shuffle, which a join on the same key can reuse."""
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(keys))
    return rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def unwrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns. Each of `extra_columns` replaces the column of that name or is appended."""
    row = F.col("row")
    columns = [
        extra_columns.pop(name.lower(), row[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in extra_columns.items())
    )


def _extract_six_bits(number: Column, place: int) -> Column:
    return F.shiftright(number, 6 * place).bitwiseAND(63).cast("int")
