"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

1. Seed. Join documents on winnowed `anchors`. Hits with the same source and shift form one region.
2. Extend. Compare the words of each region with its source, in both directions from each seed.
3. Reseed. A window that differs from its source, or has none, may still match another document with the same
   anchor. Join these few windows again, using the entire window as the anchor.

The matches are then merged into maximal repeated spans. Only the words in each region are compared, never pairs
of full texts, and texts with no regions are not shuffled.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripflow.llm.anchors import find_anchor_hits
from tripflow.llm.rows import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    split_by_bloom_filter,
    unwrap_rows,
)
from tripflow.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    to_record_batches,
    iter_records,
    stored,
    stores_result,
)
from tripflow.llm.words import iter_utf8_texts
from tripflow.operators.joins import join_salted

MIN_WORDS = 13
ANCHOR_WORDS = 6
# A region's seeds all fall within one block of this many words, which bounds the row size.
_BLOCK_WORDS = 512
# Likewise, the passages in one request row all start within one block of this many words.
_REQUEST_WORDS = 8 * _BLOCK_WORDS
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_SPAN_FIELDS = [
    ("doc_id", pa.int64()),
    ("version", pa.int64()),
    ("start", pa.int32()),
    ("end", pa.int32()),
]
_SPAN_DDL = "doc_id long, version long, start int, end int"
_SPAN_NAMES = [name for name, _ in _SPAN_FIELDS]
_SOURCE_SPAN = ["source_id", "source_version", "source_start", "source_end"]


def find_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Find the maximal word spans [`start`, `end`) that repeat text from documents with a smaller `doc_id`.

    A word belongs to a span if it is in a window of `min_words` consecutive words that also appears in such a
    document. Repeats within one document or under the same id are ignored, as are rows with a null id. A span's
    `version` distinguishes different texts with the same id.
    """
    return _compute_spans(*_prepare_documents(documents), min_words, anchor_words)


def remove_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, adding `n_words` (before removal) and `n_removed`.

    Texts without repeats, including null and empty ones, are unchanged. Otherwise each remaining word keeps its
    trailing whitespace. Windows are matched against the original input, and duplicate rows get the same result.
    Very long texts are compared region by region. Other columns pass through, and empty input gives empty output.
    """
    rows, text_bytes = _prepare_documents(documents)
    bounds = F.flatten(F.sort_array(F.collect_list(F.array("start", "end"))))
    doc_spans = stored(
        _compute_spans(rows, text_bytes, min_words, anchor_words)
        .groupBy(DOCUMENT_KEY)
        .agg(bounds.alias("bounds"))
    )
    candidates, unmatched = split_by_bloom_filter(rows, doc_spans.select(DOCUMENT_KEY))
    rows = candidates.join(doc_spans, DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    cleaned = apply_arrow_udf(
        rows,
        _remove_spans,
        "struct<text: binary, n_words: long, n_removed: long>",
        "row.text",
        "bounds",
    )
    text = F.coalesce(F.col("cut.text").cast("string"), "row.text")
    return unwrap_rows(
        rows.select("row", cleaned.alias("cut")),
        text=text,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )


def extend(
    target: list, source: list, seeds: list[int], anchor_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the maximal matches around the seeds in two aligned word lists. None never matches."""
    end = 0
    for seed in seeds:
        if seed < end:
            continue
        start = end = seed
        while (
            start > 0
            and target[start - 1] is not None
            and target[start - 1] == source[start - 1]
        ):
            start -= 1
        while (
            end < len(target) and target[end] is not None and target[end] == source[end]
        ):
            end += 1
        if end >= seed + anchor_words:
            yield start, end


def _prepare_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return each `row` with its `doc_id` and `version`, plus the total text size in bytes.

    Every seed includes the version, so it is a hash of the text only when there are duplicate ids, and 0 otherwise.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    duplicate_id_check = F.count("doc_id") > F.count_distinct("doc_id")
    has_duplicate_ids, text_bytes = rows.agg(
        duplicate_id_check, F.zeroifnull(F.sum(F.octet_length("row.text")))
    ).first()
    return (
        rows.withColumn(
            "version",
            F.xxhash64("row.text") if has_duplicate_ids else F.lit(0).cast("long"),
        ),
        text_bytes,
    )


@stores_result
def _compute_spans(
    rows: DataFrame, text_bytes: int, min_words: int, anchor_words: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            "An anchor must have between one word and the words of the shortest repeat."
        )
    texts = rows.select(
        *DOCUMENT_KEY, F.col("row.text").cast("binary").alias("text")
    ).dropna()
    seed_results = _find_seed_matches(
        texts, text_bytes, min_words=min_words, anchor_words=anchor_words
    )
    matches = seed_results.filter(F.col("reseed").isNull()).select(_SPAN_NAMES)
    return _merged(
        matches.union(
            _match_reseeded_windows(seed_results.filter(F.col("reseed").isNotNull()))
        )
    )


@stores_result
def _find_seed_matches(texts: DataFrame, text_bytes: int, **sizes: int) -> DataFrame:
    regions = stored(
        _build_candidate_regions(find_anchor_hits(texts, text_bytes, **sizes), **sizes)
    )
    passage_pairs = _join_passages(regions, _fetch_region_passages(regions, texts))
    return map_batches(
        passage_pairs, partial(_extend_matches, **sizes), f"{_SPAN_DDL}, reseed binary"
    )


def _build_candidate_regions(
    hits: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Group seeds with the same source and `shift` into regions, padded to cover every window around them."""
    block = F.floor(F.col("position") / _BLOCK_WORDS)
    padding = min_words - anchor_words
    return (
        hits.groupBy(
            *DOCUMENT_KEY, "source_id", "source_version", "shift", block.alias("block")
        )
        .agg(F.sort_array(F.collect_set("position")).alias("seeds"))
        .withColumns(
            {
                "start": F.array_min("seeds") - padding,
                "end": F.array_max("seeds") + min_words,
            }
        )
        .withColumns(
            {
                "source_start": F.col("start") - F.col("shift"),
                "source_end": F.col("end") - F.col("shift"),
            }
        )
        .drop("block", "shift")
    )


@stores_result
def _fetch_region_passages(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the `words` of each region (`side` 0) and its source (`side` 1), extracting shared source passages only once."""
    target_spans = regions.select(*_SPAN_NAMES, F.lit(0).alias("side"))
    source_spans = regions.select(*_SOURCE_SPAN, F.lit(1))
    grouped_spans = target_spans.union(source_spans.dropna()).groupBy(
        *DOCUMENT_KEY, F.floor(F.col("start") / _REQUEST_WORDS).alias("stretch")
    )
    requests = stored(
        grouped_spans.agg(
            F.collect_set(F.array("start", "end", "side")).alias("spans")
        ).drop("stretch")
    )
    candidates, _ = split_by_bloom_filter(texts, requests.select(DOCUMENT_KEY))
    return map_batches(
        deduplicate_by_key(candidates).join(requests, DOCUMENT_KEY),
        _extract_passages,
        f"{_SPAN_DDL}, words binary, side int",
    )


def _join_passages(regions: DataFrame, passages: DataFrame) -> DataFrame:
    """Join regions to their target and source passages. A missing source is treated as empty, so all windows are reseeded."""
    targets, sources = (
        passages.filter(F.col("side") == side).drop("side") for side in (0, 1)
    )
    return (
        regions.join(targets, _SPAN_NAMES)
        # Regions without a source use their own id as the join key to avoid skew. No passage ends at 0, so none matches.
        .withColumn("source_id", F.coalesce("source_id", "doc_id"))
        .fillna(0, _SOURCE_SPAN)
        .join(sources.toDF(*_SOURCE_SPAN, "source_words"), _SOURCE_SPAN, "left")
        .withColumn("source_words", F.coalesce("source_words", F.lit(b"")))
        .select(
            *_SPAN_NAMES, "seeds", "words", "source_id", "source_start", "source_words"
        )
    )


def _extract_passages(batches: Batches) -> Batches:
    cached_split = lru_cache(maxsize=1)(bytes.split)

    def iter_passages() -> Iterator[tuple]:
        for doc_id, version, text, spans in iter_records(batches):
            words = cached_split(text)
            for start, end, side in spans:
                yield doc_id, version, start, end, b" ".join(
                    words[max(start, 0) : end]
                ), side

    return to_record_batches(
        iter_passages(),
        pa.schema([*_SPAN_FIELDS, ("words", pa.binary()), ("side", pa.int32())]),
    )


def _extend_matches(batches: Batches, min_words: int, anchor_words: int) -> Batches:
    """Emit each region's matches of at least `min_words`, plus each unmatched window around a seed with a `reseed` hash."""

    def split_and_pad(words: bytes, start: int, size: int) -> list:
        left_padded = [None] * max(-start, 0) + words.split()
        return left_padded + [None] * (size - len(left_padded))

    def iter_results() -> Iterator[tuple]:
        for (
            doc_id,
            version,
            start,
            end,
            seeds,
            words,
            source_id,
            source_start,
            source_words,
        ) in iter_records(batches):
            target = split_and_pad(words, start, end - start)
            source = split_and_pad(source_words, source_start, end - start)
            seeds = [seed - start for seed in seeds]
            unmatched_starts = set(
                chain.from_iterable(
                    range(seed + anchor_words - min_words, seed + 1) for seed in seeds
                )
            )
            for span_start, span_end in extend(target, source, seeds, anchor_words):
                unmatched_starts.difference_update(
                    range(span_start, span_end - min_words + 1)
                )
                if span_end - span_start >= min_words and source_id < doc_id:
                    yield doc_id, version, start + span_start, start + span_end, None
            for span_start in unmatched_starts:
                if (
                    target[span_start] is not None
                    and target[span_start + min_words - 1] is not None
                ):
                    digest = xxh3_128_digest(
                        b" ".join(target[span_start : span_start + min_words])
                    )
                    yield doc_id, version, start + span_start, start + span_start + min_words, digest

    return to_record_batches(
        iter_results(), pa.schema([*_SPAN_FIELDS, ("reseed", pa.binary())])
    )


def _match_reseeded_windows(windows: DataFrame) -> DataFrame:
    min_id = F.min("doc_id").alias("source_id")
    max_id = F.max("doc_id").alias("last")
    shared_hashes = stored(
        windows.groupBy("reseed")
        .agg(min_id, max_id, F.count("*").alias("count"))
        .filter("source_id < last")
    )
    joined = join_salted(
        windows,
        shared_hashes.select("reseed", "source_id"),
        ["reseed"],
        sizes=shared_hashes,
    )
    return joined.filter("source_id < doc_id").select(_SPAN_NAMES)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. One task sorts a document's distinct spans, whose count is bounded by its length."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens", previous_max_end.isNull() | (previous_max_end < F.col("start"))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Remove the spans from each text, returning a null text if there are none. `bounds` alternates starts and ends."""
    results = []
    for text, span_bounds in zip(
        iter_utf8_texts(texts), bounds.to_pylist(), strict=True
    ):
        if not span_bounds:
            results.append((None, len(text.split()), 0))
            continue
        words = _WORD_AND_SPACE.findall(text)
        offsets = [0, *span_bounds, len(words)]
        remaining_words = list(
            chain.from_iterable(
                words[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
        results.append(
            (
                b"".join(remaining_words).rstrip(),
                len(words),
                len(words) - len(remaining_words),
            )
        )
    return pa.array(
        results,
        pa.struct(
            [("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
        ),
    )
