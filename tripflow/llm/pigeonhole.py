"""Hamming distance similarity join on 64-bit codes, using the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold (-1 skips the partition). If the thresholds sum to
`distance - m + 1`, two codes within `distance` bits are within the threshold in at least one partition.
Thresholds are allocated per code, so each code can avoid the partitions where it would generate many
candidates. See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import star_forest
from tripflow.llm.tasks import Batches, make_record_batch, map_batches, stored

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# A skewed bucket with more postings or probes than this is split into tiles of about this many of each.
TILE_ROWS = 512
# Candidate counts are estimated from exact histograms over slices of this many bits, assumed to be independent.
_SLICE_BITS = 8
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions and, per slice, the fraction of all codes at each distance from each value."""

    positions: np.ndarray
    shares: list[np.ndarray]

    def costs(self, bits: np.ndarray, total: int, distance: int) -> np.ndarray:
        """Estimate each code's probing cost for every threshold from -1 to `distance`."""
        candidate_counts = np.zeros((len(bits), distance + 1))
        candidate_counts[:, 0] = total
        for positions, fractions in zip(
            _split_bit_positions(self.positions), self.shares, strict=True
        ):
            distance_probs, previous_counts = (
                fractions[_values(bits, positions)],
                candidate_counts,
            )
            candidate_counts = np.stack(
                [
                    (previous_counts[:, : d + 1] * distance_probs[:, d::-1]).sum(1)
                    for d in range(distance + 1)
                ],
                1,
            )
        probe_counts = np.array(
            [comb(len(self.positions), d) for d in range(distance + 1)], float
        )
        return np.pad(
            (candidate_counts + PROBE_COST * probe_counts).cumsum(1), ((0, 0), (1, 0))
        )


def find_spanning_edges(
    codes: DataFrame, distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (`high`, `low`) edges over distinct `code` values with the same connected components as all matches.

    Every pair within `distance` bits is found, but each task emits only a spanning forest of its pairs, so a
    dense cluster never produces quadratic output. `codes` is read several times and should be materialised.
    """
    total, partitions = fit_partitions(codes, distance)
    generate_entries = partial(
        _generate_postings_and_probes,
        partitions=partitions,
        total=total,
        distance=distance,
    )
    entries = map_batches(
        codes.select("code"),
        generate_entries,
        "bucket long, code long, is_probe boolean",
    )

    is_probe = F.col("is_probe")
    posting_splits, probe_splits = (
        F.ceil(F.count_if(side) / tile_rows) for side in (~is_probe, is_probe)
    )
    skewed_buckets = stored(
        entries.groupBy("bucket")
        .agg(
            F.greatest(posting_splits, F.lit(1)).alias("across"),
            F.greatest(probe_splits, F.lit(1)).alias("down"),
        )
        .filter("across > 1 OR down > 1")
    )
    # Replicate probes along a row of the bucket's tile grid and postings along a column, so each pair shares one tile.
    grid_columns = F.coalesce("across", F.lit(1))
    grid_rows = F.coalesce("down", F.lit(1))
    code_hash = F.xxhash64("code")
    row_start = F.pmod(code_hash, grid_rows) * grid_columns
    column = F.pmod(code_hash, grid_columns)
    tiles = F.when(
        is_probe, F.sequence(row_start, row_start + grid_columns - 1)
    ).otherwise(
        F.sequence(column, column + (grid_rows - 1) * grid_columns, grid_columns)
    )
    tiled_entries = (
        entries.join(skewed_buckets, "bucket", "left")
        .select("bucket", F.explode(tiles).alias("tile"), "is_probe", "code")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "is_probe")
    )
    return map_batches(
        tiled_entries,
        partial(_verify_candidates, distance=distance),
        "high long, low long",
    )


def fit_partitions(codes: DataFrame, distance: int) -> tuple[int, list[BitPartition]]:
    """Return the number of codes and their bit partitions, fitted from statistics over all codes."""
    moments = _sum_bit_statistic(codes, _bit_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    total = int(moments[-1, -1])
    groups = group_bits(
        moments[:-1, :-1] / max(total, 1), partition_count(total, distance)
    )

    slices = [
        positions for group in groups for positions in _split_bit_positions(group)
    ]
    num_bins = 2**_SLICE_BITS
    histograms = _sum_bit_statistic(
        codes, partial(_slice_histograms, slices=slices), len(slices) * num_bins
    ).reshape(-1, num_bins)
    hamming_distances = np.bitwise_count(
        np.arange(num_bins)[:, None] ^ np.arange(num_bins)
    )
    fractions = (
        np.stack([(hamming_distances == d) @ h for d in range(distance + 1)], 1)
        / max(total, 1)
        for h in histograms
    )
    return total, [
        BitPartition(group, [next(fractions) for _ in _split_bit_positions(group)])
        for group in groups
    ]


def partition_count(total: int, distance: int) -> int:
    """Choose the number of bit partitions for `total` uniform codes. Fewer mean more probes but smaller buckets."""

    def estimate_cost(count: int) -> float:
        width, (base_budget, remainder) = BITS // count, divmod(distance + 1, count)
        num_probes = sum(
            comb(width, d)
            for partition_idx in range(count)
            for d in range(base_budget + (partition_idx < remainder))
        )
        return num_probes * (PROBE_COST + total / 2**width)

    return min(range(2, max(2, min(distance + 1, BITS)) + 1), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, count: int) -> list[np.ndarray]:
    """Split the bits into `count` evenly sized groups, keeping correlated bits together.

    `cooccurrence[i, j]` is the fraction of codes with both bit i and bit j set.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(np.arange(BITS), count)):
        group: list[int] = []
        while len(group) < size:
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds per code and partition, using dynamic programming.

    `costs[p][i, u]` is the cost of threshold `u - 1` for code i in partition p. Across partitions, the chosen
    values of u must sum to the last column index.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(cost.shape[1])
        ]
        min_costs = np.stack([option.min(1) for option in options], 1)
        choices.append(np.stack([option.argmin(1) for option in options], 1))
    remaining_budget = np.full(len(min_costs), min_costs.shape[1] - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(min_costs)), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.stack([remaining_budget, *reversed(allocations)], 1) - 1


def _generate_postings_and_probes(
    batches: Batches, partitions: list[BitPartition], total: int, distance: int
) -> Batches:
    """For each code and bit partition, emit one posting and a probe for every bucket within its threshold."""
    for codes in _iter_code_batches(batches):
        bits = _bits(codes)
        thresholds = allocate_thresholds(
            [partition.costs(bits, total, distance) for partition in partitions]
        )
        for partition_idx, partition in enumerate(partitions):
            buckets = _values(bits, partition.positions) | partition_idx << 32
            yield make_record_batch(
                bucket=buckets, code=codes, is_probe=np.zeros(len(codes), bool)
            )
            for num_flips in range(
                min(thresholds[:, partition_idx].max(), len(partition.positions)) + 1
            ):
                masks = [
                    sum(1 << bit for bit in c)
                    for c in combinations(range(len(partition.positions)), num_flips)
                ]
                should_probe = thresholds[:, partition_idx] >= num_flips
                probe_buckets = (buckets[should_probe, None] ^ np.array(masks)).ravel()
                yield make_record_batch(
                    bucket=probe_buckets,
                    code=codes[should_probe].repeat(len(masks)),
                    is_probe=probe_buckets >= 0,
                )


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    for tile_ids, is_probe, codes in _iter_complete_tiles(batches):
        postings = codes[~is_probe]
        postings_per_tile = np.bincount(tile_ids[~is_probe], minlength=tile_ids[-1] + 1)
        counts = postings_per_tile[tile_ids[is_probe]]
        offsets = (postings_per_tile.cumsum() - postings_per_tile)[tile_ids[is_probe]]
        probes = codes[is_probe].repeat(counts)
        candidates = postings[
            np.arange(len(probes))
            + (offsets - (counts.cumsum() - counts)).repeat(counts)
        ]
        # Both codes in a pair probe for each other, so keep only one direction.
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= distance
        ) & (candidates < probes)
        high, low = star_forest(probes[is_match], candidates[is_match])
        yield make_record_batch(high=high, low=low)


def _iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rebatch sorted entries on tile boundaries, yielding arrays of zero-based tile id, `is_probe` and `code`."""

    def assign_tile_ids(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_new_tile = (np.diff(rows[:2], axis=1, prepend=rows[:2, :1]) != 0).any(axis=0)
        return is_new_tile.cumsum(), rows[2].astype(bool), rows[3]

    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = np.stack(
            [column.cast(pa.int64()).to_numpy() for column in batch.columns]
        )
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            buffer = np.hstack([buffer, columns[:, start : start + _BATCH_ROWS]])
            if last_tile_start := int(
                (buffer[:2] == buffer[:2, -1:]).all(axis=0).argmax()
            ):
                yield assign_tile_ids(buffer[:, :last_tile_start])
                buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield assign_tile_ids(buffer)


def _sum_bit_statistic(
    codes: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum `statistic`, which maps a bit matrix to `size` counts, over all codes."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = sum(
            (
                statistic(_bits(code_batch)).ravel()
                for code_batch in _iter_code_batches(batches)
            ),
            np.zeros(size, np.int64),
        )
        yield make_record_batch(slot=np.arange(size), count=sums)

    sums = (
        map_batches(codes.select("code"), compute_partial_sums, "slot long, count long")
        .groupBy("slot")
        .sum("count")
    )
    slots, counts = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(slots, counts, size)


def _bit_moments(bits: np.ndarray) -> np.ndarray:
    augmented = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float32)
    return (augmented.T @ augmented).astype(np.int64)


def _slice_histograms(bits: np.ndarray, slices: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.bincount(_values(bits, positions), minlength=2**_SLICE_BITS)
            for positions in slices
        ]
    )


def _iter_code_batches(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield batch["code"].slice(start, _BATCH_ROWS).to_numpy()


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_bit_positions(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, -(-len(positions) // _SLICE_BITS))
