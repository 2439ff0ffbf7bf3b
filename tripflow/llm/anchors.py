"""Join documents on winnowed anchors to find seeds that can be extended into repeated passages.

Winnowing selects the shingle with the smallest hash in every window of `min_words` words. Identical windows select
the same anchor, so no repeat of that length is missed. Seeds are packed by anchor bucket and shuffled once. Each is
paired only with the earliest seed of its anchor, so a passage in n documents yields O(n) hits instead of O(n^2).

A window longer than its anchor covers the anchor's left or right flank. A seed that shares neither flank with
another seed is a false positive and is dropped, so most documents need no further processing.

To limit skew, an anchor that is frequent within a task is split by salting, so that the task's seeds form a
separate group. The seeds of the first document in each group of a split anchor have no source.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripflow.llm.tasks import (
    Batches,
    make_record_batch,
    map_batches,
    map_groups,
    shuffle_partitions,
    slice_by_bytes,
)
from tripflow.llm.words import (
    mix_bits,
    fast_word_hashes,
    rolling_hashes,
    iter_utf8_texts,
)

# An anchor is split if it occurs more than this many times in one batch of a task's seeds.
CROWDED_SEEDS = 16
# Approximate amount of input text per seed bucket.
BUCKET_TEXT_BYTES = 32 << 20

_BYTES_AT_ONCE = 1 << 19
_SEED_BATCH_SIZE = 1 << 19
# Mostly-zero bytes are adjacent so that they compress well in the shuffle.
_SEED_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("left", "<u2"),
        ("right", "<u2"),
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("is_split", "?"),
        ("position", ">i4"),
    ]
)
_HIT_SCHEMA = "doc_id long, version long, position int, source_id long, source_version long, shift int"


def find_anchor_hits(
    texts: DataFrame, text_bytes: int, min_words: int, anchor_words: int
) -> DataFrame:
    """Find the seeds that may belong to a repeated passage.

    The input has `doc_id`, `version` and a binary `text` column whose total size is `text_bytes`.

    Each hit has the seed's `position` in its document, the `source_id` and `source_version` of the earliest seed's
    document, and the `shift` from that seed's position. The last three are null if there is no source.
    """
    buckets = max(
        text_bytes // BUCKET_TEXT_BYTES, 4 * shuffle_partitions(texts.sparkSession)
    )
    bucket_seeds = partial(
        _bucket_seeds,
        buckets=buckets,
        crowd=CROWDED_SEEDS,
        min_words=min_words,
        anchor_words=anchor_words,
    )
    return map_groups(
        map_batches(texts, bucket_seeds, "bucket long, seeds binary"),
        ["bucket"],
        _find_bucket_hits,
        _HIT_SCHEMA,
    )


def winnow(
    hashes: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum in each window of `width` hashes beginning at `starts`."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    positions = (
        sliding_window_view(hashes, width).argmin(axis=1)
        + np.arange(len(hashes) - width + 1)
    )[starts]
    return positions[np.diff(positions, prepend=-1) != 0]


def _extract_seeds(
    texts: pa.RecordBatch, min_words: int, anchor_words: int
) -> np.ndarray:
    """Extract the seeds from a batch of texts.

    A flank that crosses a document boundary has an arbitrary hash, but no window covers it.
    """
    word_hashes, doc_offsets = fast_word_hashes(list(iter_utf8_texts(texts["text"])))
    doc_indices = np.arange(texts.num_rows).repeat(np.diff(doc_offsets))
    window_end_docs = doc_indices[min_words - 1 :]
    anchors = rolling_hashes(word_hashes, anchor_words)
    positions = winnow(
        anchors,
        min_words - anchor_words + 1,
        np.flatnonzero(doc_indices[: len(window_end_docs)] == window_end_docs),
    )

    seeds = np.zeros(len(positions), _SEED_DTYPE)
    seeds["anchor"], seeds["position"] = (
        anchors[positions],
        positions - doc_offsets[doc_indices[positions]],
    )
    for name in ("doc_id", "version"):
        seeds[name] = texts[name].to_numpy()[doc_indices[positions]]
    if flank_words := (min_words - anchor_words + 1) // 2:
        flank_hashes = rolling_hashes(np.pad(word_hashes, flank_words), flank_words)
        seeds["left"], seeds["right"] = (
            flank_hashes[positions],
            flank_hashes[positions + flank_words + anchor_words],
        )
    return seeds


def _bucket_seeds(
    batches: Batches, buckets: int, crowd: int, min_words: int, anchor_words: int
) -> Batches:
    def iter_seed_batches() -> Iterator[np.ndarray]:
        pending = [np.empty(0, _SEED_DTYPE)]
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BYTES_AT_ONCE):
                pending.append(
                    _extract_seeds(batch[row_slice], min_words, anchor_words)
                )
                if sum(map(len, pending)) >= _SEED_BATCH_SIZE:
                    yield np.concatenate(pending, dtype=_SEED_DTYPE)
                    del pending[1:]
        yield np.concatenate(pending, dtype=_SEED_DTYPE)

    for seeds in (
        _split_hot_anchors(seed_batch, crowd) for seed_batch in iter_seed_batches()
    ):
        bucket_ids = (seeds["anchor"] % buckets).astype(np.int64)
        nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
        offsets = np.append(0, counts.cumsum() * _SEED_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(seeds.take(bucket_ids.argsort(kind="stable")).tobytes()),
        ]
        yield make_record_batch(
            bucket=nonempty_buckets,
            seeds=pa.Array.from_buffers(pa.binary(), len(nonempty_buckets), buffers),
        )


def _split_hot_anchors(seeds: np.ndarray, crowd: int) -> np.ndarray:
    """Salt the anchors that occur more than `crowd` times.

    An unsalted copy of each hot anchor's first seed marks the anchor as split in its original bucket.
    """
    _, first_indices, group_ids, counts = np.unique_all(seeds["anchor"])
    hot_indices = np.flatnonzero(counts[group_ids] > crowd)
    seeds["is_split"][hot_indices] = True
    split_markers = seeds[first_indices[counts > crowd]]
    first_seeds = seeds[first_indices[group_ids[hot_indices]]]
    # Duplicates of a row would get the same salted anchor in every task, but only one copy is needed.
    dedup_key = ["doc_id", "version", "position"]
    duplicates = hot_indices[
        (seeds[hot_indices][dedup_key] == first_seeds[dedup_key])
        & (hot_indices != first_indices[group_ids[hot_indices]])
    ]
    seeds["anchor"][hot_indices] = mix_bits(
        first_seeds["anchor"] + first_seeds["doc_id"].astype(np.uint64)
    )
    return np.concatenate(
        [np.delete(seeds, duplicates), split_markers], dtype=_SEED_DTYPE
    )


def _find_bucket_hits(parcels: pa.Table) -> pa.Table:
    seeds = np.frombuffer(b"".join(parcels["seeds"].to_pylist()), _SEED_DTYPE)
    seeds = seeds[_is_duplicated(seeds["anchor"]) | seeds["is_split"]]
    # Keep every seed of a split anchor, since its other groups are not visible from this bucket.
    seeds["is_split"] = np.isin(seeds["anchor"], seeds["anchor"][seeds["is_split"]])
    left_matches, right_matches = (
        _is_duplicated(seeds["anchor"] + mix_bits(seeds[side].astype(np.uint64)))
        for side in ("left", "right")
    )
    seeds = seeds[left_matches | right_matches | seeds["is_split"]]

    seeds = seeds[
        np.lexsort(
            [seeds[name] for name in ("position", "version", "doc_id", "anchor")]
        )
    ]
    first_indices = np.searchsorted(seeds["anchor"], seeds["anchor"])
    is_hit = (first_indices != np.arange(len(seeds))) | seeds["is_split"]
    hits = seeds[is_hit]
    sources = seeds[first_indices[is_hit]]
    no_source = hits["is_split"] & (hits["doc_id"] == sources["doc_id"])
    return pa.table(
        {
            "doc_id": hits["doc_id"].copy(),
            "version": hits["version"].copy(),
            "position": hits["position"].astype(np.int32),
            "source_id": pa.array(sources["doc_id"].copy(), mask=no_source),
            "source_version": pa.array(sources["version"].copy(), mask=no_source),
            "shift": pa.array(hits["position"] - sources["position"], mask=no_source),
        }
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, group_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[group_ids] > 1
