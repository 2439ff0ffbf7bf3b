"""Pack tokenized documents into evenly filled windows using multiway differencing.

Each document first fills as many full windows as it can. The remainders of about a thousand documents are then
partitioned together: each starts as a partial partition, and the two most imbalanced partitions are merged until
one is left, pairing the heaviest window of one with the lightest of the other. If any window exceeds the capacity,
the window count is increased. See Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982.

Each task packs its own input, so nothing is shuffled or materialized, and keeps one block in memory at a time.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tasks import Batches, map_batches, to_record_batches
from tripflow.llm.tokens import BroadcastTokenizer

WINDOW_TOKENS = 1024
END_OF_DOCUMENT = 0
# A block's remainders are split once more if the unused fraction of their windows would exceed this.
MAX_PADDING = 0.005
# Number of document remainders that are partitioned together.
BLOCK_DOCUMENTS = 1024

# Splits are tried at multiples of half the capacity, then a quarter, and so on, up to this many halvings.
_MAX_HALVINGS = 4
_PARTITION_ID_SHIFT = 33
_PIECE_COLUMN_TYPES = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "ids": "binary",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
    "padding": "long",
}


class Window(NamedTuple):
    """The total size and indices of the items packed into one window."""

    load: int
    items: list[int]


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, offset: int, length: int) -> "_Piece":
        return _Piece(
            self.doc_id,
            self.start + offset,
            length,
            self.ids[4 * offset : 4 * (offset + length)],
            self.doc_tokens,
        )


def pack_evenly(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    max_padding: float = MAX_PADDING,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the pieces into sequences of at most `capacity` tokens.

    Returns one row per piece: its `doc_id`, its `start` and `length` in the document, its token `ids` as
    little-endian uint32, the document's total `doc_tokens`, its `sequence_id`, and its `offset` in that sequence,
    where pieces are contiguous. `padding` is the sequence's unused capacity, or 0 if the sequence length is a
    power of two. The remainder after a document's full windows is split at most once.

    A null or empty text yields only `end_id`, and a long text spans as many windows as needed. Duplicate rows and
    rows with a null id are packed normally; ties in length are broken by id and text. The result is deterministic
    for a given partitioning. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or block_documents < 1:
        raise ValueError("A window must hold a token, and a block a document.")
    # Sort so that a retried task produces identical sequences.
    texts = documents.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    build_sequences = partial(
        _build_sequences,
        capacity=capacity,
        max_padding=max_padding,
        block_documents=block_documents,
    )
    schema = pa.schema(
        {
            name: pa.binary() if data_type == "binary" else pa.int64()
            for name, data_type in _PIECE_COLUMN_TYPES.items()
        }
    )

    def pack_partition(batches: Batches) -> Batches:
        return to_record_batches(
            _place_pieces(
                build_sequences(_tokenize_documents(batches, tokenizer, end_id)),
                capacity,
            ),
            schema,
            1024,
        )

    return map_batches(
        texts,
        pack_partition,
        ", ".join(
            f"{name} {data_type}" for name, data_type in _PIECE_COLUMN_TYPES.items()
        ),
    )


def multiway_differencing(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items of positive size into at most `num_windows` windows of nearly equal load.

    A partial partition is a heap of only its non-empty windows, so the cost of a merge scales with the smaller
    side. Its imbalance is its maximum load minus its minimum load, with ties broken by item index.
    """
    partitions = [
        (-size, item, size, [Window(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, first), (_, _, other_max_load, second) = heappop(
            partitions
        ), heappop(partitions)
        smaller, merged = sorted((first, second), key=len)
        # Each side's heaviest windows pair with the other's empty ones, so only the lightest need combining.
        overlap = range(len(first) + len(second) - num_windows)
        ascending, descending = [heappop(merged) for _ in overlap], [
            heappop(smaller) for _ in overlap
        ][::-1]
        combined = [
            Window(a.load + b.load, a.items + b.items)
            for a, b in zip(ascending, descending, strict=True)
        ]
        for window in smaller + combined:
            heappush(merged, window)
        max_load = max(max_load, other_max_load, *(window.load for window in combined))
        min_load = merged[0].load if len(merged) == num_windows else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, merged))
    return partitions[0][-1] if partitions else []


def pack_into_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into windows whose load is at most `capacity`.

    Starts with the minimum possible window count and, on each retry, adds enough windows to hold the overflow.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than a window.")
    num_windows, overflow, windows = 0, sum(sizes), []
    while overflow:
        num_windows += -(-overflow // capacity)
        windows = multiway_differencing(sizes, num_windows)
        overflow = sum(max(window.load - capacity, 0) for window in windows)
    return windows


def _tokenize_documents(
    batches: Batches, tokenizer: BroadcastTokenizer, end_id: int
) -> Iterator[_Piece]:
    for batch in batches:
        encoded = (
            ids for chunk in tokenizer.encoder().encode(batch["text"]) for ids in chunk
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            token_bytes = ids.values.to_numpy().astype(
                "<u4", copy=False
            ).tobytes() + end_id.to_bytes(4, "little")
            yield _Piece(doc_id, 0, len(ids) + 1, token_bytes, len(ids) + 1)


def _build_sequences(
    documents: Iterator[_Piece], capacity: int, max_padding: float, block_documents: int
) -> Iterator[list[_Piece]]:
    remainders: list[_Piece] = []
    for document in documents:
        num_full_windows, remainder_length = divmod(document.length, capacity)
        yield from (
            [document.part(window * capacity, capacity)]
            for window in range(num_full_windows)
        )
        if remainder_length:
            remainders.append(
                document.part(num_full_windows * capacity, remainder_length)
            )
        if len(remainders) == block_documents:
            yield from _balance_remainders(remainders, capacity, max_padding)
            remainders = []
    yield from _balance_remainders(remainders, capacity, max_padding)


def _balance_remainders(
    remainders: list[_Piece], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Pack remainders into windows, splitting them only as finely as needed to keep padding low.

    Differencing can only balance loads as finely as its small items allow. Splitting at the last multiple of the
    granularity produces heads that fit together and short tails.
    """
    total_tokens = sum(remainder.length for remainder in remainders)
    packings = []
    for halvings in range(_MAX_HALVINGS + 1):
        pieces = [
            piece
            for remainder in remainders
            for piece in _split_piece(remainder, max(capacity >> halvings, 1))
        ]
        windows = pack_into_windows([piece.length for piece in pieces], capacity)
        packings.append(
            [[pieces[item] for item in sorted(window.items)] for window in windows]
        )
        if (
            len(windows) * capacity - total_tokens
            < max(max_padding * len(windows), 1) * capacity
        ):
            break
    return min(packings, key=len)


def _split_piece(piece: _Piece, granularity: int) -> list[_Piece]:
    tail_length = piece.length % granularity
    head_length = piece.length - tail_length
    return (
        [piece.part(0, head_length), piece.part(head_length, tail_length)]
        if head_length and tail_length
        else [piece]
    )


def _place_pieces(sequences: Iterator[list[_Piece]], capacity: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(
        sequences, TaskContext.get().partitionId() << _PARTITION_ID_SHIFT
    ):
        offset = 0
        length = sum(piece.length for piece in pieces)
        for piece in pieces:
            yield *piece, sequence_id, offset, (
                0 if length.bit_count() == 1 else capacity - length
            )
            offset += piece.length
