"""Pack tokenised documents into fixed-length sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing for the whole corpus is planned from a histogram of
piece lengths, which has at most `capacity` rows. Each piece is then assigned a slot by its rank among pieces of
the same length. See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import join_decisions, numbered, unwrap_rows
from tripflow.llm.tasks import Batches, map_batches, to_record_batches, stores_result
from tripflow.llm.tokens import BroadcastTokenizer
from tripflow.operators.scans import with_running_aggregates
from tripflow.sources.literals import create_small_dataframe

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_SLOT_SCHEMA = "size long, first_rank long, sequences long, copies long, first_sequence long, first_offset long"


def split_into_pieces(
    documents: DataFrame,
    tokenizer: BroadcastTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each row, append `end_id`, and return pieces as `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, into full pieces and a remainder. `ids` holds little-endian
    uint32 token ids. Null or empty text produces one piece containing only `end_id`. Duplicate rows and rows
    with a null id are processed normally. Other columns are not read. Empty input produces empty output.
    """
    build_pieces = partial(
        _build_piece_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(
        texts,
        build_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Sequences are filled contiguously from offset 0.

    Each row is placed separately, including duplicates. Pieces of equal length are ordered by `doc_id` and
    `piece`. Rows whose `length` is null or outside 1 to `capacity` are kept with a null sequence and offset.
    Other columns pass through regardless of name, and empty input produces empty output. The pieces are
    materialised once; only their lengths and placements are shuffled.
    """
    rows = numbered(pieces)
    placed_pieces = join_decisions(rows, _compute_placements(rows, capacity))
    return unwrap_rows(
        placed_pieces,
        sequence_id=F.col("decision.sequence_id"),
        offset=F.col("decision.offset"),
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, concatenated `ids`, and piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack `counts[n]` items of each size n into bins, yielding (item counts by size, number of such bins).

    Bin capacity is `len(counts) - 1`. Each bin is filled greedily with the largest items that fit. If it then
    holds several items, the smallest is swapped for the best-fitting pair of unpacked items, provided the pair
    leaves less free space. The same pattern would be chosen again while enough items remain, so all identical
    bins are emitted in one step.
    """
    remaining = counts.copy()
    capacity = len(counts) - 1
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while (fitting_sizes := np.flatnonzero(remaining[: free_space + 1])).size:
            smallest = int(fitting_sizes[-1])
            pattern[smallest] = min(int(remaining[smallest]), free_space // smallest)
            remaining[smallest] -= pattern[smallest]
            free_space -= pattern[smallest] * smallest
        if (
            free_space
            and pattern.total() > 1
            and sum(pair := _find_best_fit_pair(remaining, free_space + smallest))
            > smallest
        ):
            pattern -= Counter([smallest])
            pattern.update(pair)
            remaining[smallest] += 1
            np.subtract.at(remaining, list(pair), 1)
        extra_bins = min(
            int(remaining[size]) // copies for size, copies in pattern.items()
        )
        for size, copies in pattern.items():
            remaining[size] -= extra_bins * copies
        yield pattern, extra_bins + 1


@stores_result
def _compute_placements(rows: DataFrame, capacity: int) -> DataFrame:
    """Return each `row_id` with a `decision` struct of sequence id and offset, or null if its length is invalid."""
    sizes = rows.select(
        "row_id",
        "row.doc_id",
        "row.piece",
        F.col("row.length").cast("long").alias("size"),
    )
    is_valid_size = F.col("size").between(1, capacity).eqNullSafe(True)
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in sizes.filter(is_valid_size).groupBy("size").count().collect():
        counts[size] = count

    # Safe to broadcast: the plan's size depends only on the number of distinct lengths, which is at most `capacity`.
    slots = F.broadcast(
        create_small_dataframe(
            rows.sparkSession, list(_generate_slots(best_two_fit(counts))), _SLOT_SCHEMA
        )
    )
    rank_aggregate = {"rank": (F.sum, F.lit(1).cast("long"))}
    relative_rank = F.col("rank") - F.col("first_rank")
    num_sequences = F.col("sequences")
    # Assign round-robin so adjacent ranks, such as duplicates of a document, go to different sequences.
    placement = F.struct(
        (F.col("first_sequence") + relative_rank % num_sequences).alias("sequence_id"),
        (
            F.col("first_offset")
            + F.floor(relative_rank / num_sequences) * F.col("size")
        ).alias("offset"),
    )
    return (
        with_running_aggregates(
            sizes.filter(is_valid_size),
            ["size"],
            ["doc_id", "piece", "row_id"],
            rank_aggregate,
        )
        .join(slots, "size")
        .filter(
            (relative_rank >= 0) & (relative_rank < num_sequences * F.col("copies"))
        )
        .select("row_id", placement.alias("decision"))
        .unionByName(
            sizes.filter(~is_valid_size).select("row_id"), allowMissingColumns=True
        )
    )


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two unpacked sizes with the largest sum within `free_space`, or an empty tuple if no pair fits."""
    sizes = np.repeat(
        np.arange(free_space + 1), np.minimum(remaining[: free_space + 1], 2)
    )
    partner_idx = (
        np.minimum(
            np.searchsorted(sizes, free_space - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    pair_sums = np.where(partner_idx >= 0, sizes + sizes[partner_idx], 0)
    if not pair_sums.any():
        return ()
    return int(sizes[pair_sums.argmax()]), int(sizes[partner_idx[pair_sums.argmax()]])


def _generate_slots(bins: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row per bin pattern and piece size, giving its rank range and starting position."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_bins in bins:
        offset = 0
        for size, copies in pattern.items():
            yield size, assigned_counts[
                size
            ] + 1, num_bins, copies, first_sequence, offset
            assigned_counts[size] += num_bins * copies
            offset += size * copies
        first_sequence += num_bins


def _build_piece_batches(
    batches: Batches, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> Batches:
    def iter_pieces() -> Iterator[tuple]:
        end_bytes = end_id.to_bytes(4, "little")
        for batch in batches:
            encoded = (
                ids
                for encoded_batch in tokenizer.encoder().encode(batch["text"])
                for ids in encoded_batch
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                token_bytes = (
                    ids.values.to_numpy().astype("<u4", copy=False).tobytes()
                    + end_bytes
                )
                for piece_idx, start in enumerate(
                    range(0, len(token_bytes) // 4, capacity)
                ):
                    piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
                    yield doc_id, piece_idx, start, len(piece_bytes) // 4, piece_bytes

    return to_record_batches(iter_pieces(), _PIECE_SCHEMA, 1024)
