"""Tests that SimHash groups match the connected components of all near-duplicate pairs."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpora import (
    documents,
    has_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tripflow.llm import pigeonhole
from tripflow.llm.components import component_roots
from tripflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tripflow.llm.tasks import stored
from tripflow.sources.literals import create_small_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left: int, right: int, distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= distance


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "A b C d",
        "a b c d e",
        "É é x\x0cy z w",
        random_text(1, 500, 9),
    ],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_threshold_allocation_has_minimum_cost():
    costs = [
        np.pad(part.cumsum(1), ((0, 0), (1, 0)))
        for part in np.random.default_rng(0).random((3, 50, 5)) ** 4
    ]
    valid_allocations = [
        units for units in itertools.product(range(6), repeat=3) if sum(units) == 5
    ]
    for code_index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs)):
        expected = min(
            valid_allocations,
            key=lambda units: sum(
                c[code_index, u] for c, u in zip(costs, units, strict=True)
            ),
        )
        assert tuple(thresholds + 1) == expected


def test_correlated_bits_share_a_partition():
    bits = (
        np.random.default_rng(0)
        .integers(0, 2, (4000, 4))[:, np.arange(64) % 4]
        .astype(float)
    )
    groups = pigeonhole.group_bits(bits.T @ bits / len(bits), 4)
    assert sorted(sorted(set(group % 4)) for group in groups) == [[0], [1], [2], [3]]


def test_partition_count_decreases_as_code_count_grows():
    assert [
        pigeonhole.partition_count(num_codes, 4) for num_codes in (10**3, 10**7, 10**11)
    ] == [5, 3, 2]


@pytest.mark.parametrize(
    ("partitions", "distance"), [(5, 4), (3, 4), (2, 4), (2, 0), (4, 6)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, monkeypatch, partitions, distance
):
    rng, codes = random.Random(partitions), set()
    for cluster in range(30):
        # Half of the clusters share most of their bits, which skews the bucket sizes.
        code = rng.getrandbits(64 if cluster % 2 else 20)
        for _ in range(120 if cluster < 2 else 8):
            codes.add(
                (
                    code
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
                )
                - 2**63
            )
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    codes_df = create_small_dataframe(spark, [(code,) for code in codes], "code long")
    edges = pigeonhole.find_spanning_edges(codes_df, distance, tile_rows=16).collect()
    pairs = [
        pair
        for pair in itertools.combinations(codes, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_components(codes, edges) == reference_components(codes, pairs)


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(1000), 60)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    roots_df = component_roots(
        create_small_dataframe(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    expected = reference_components(set(itertools.chain(*edges)), edges)
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_words = random_text(1, 900).split()
    near_duplicates = [
        (10 + n, " ".join([*base_words[: 20 * n], "edited", *base_words[20 * n + 1 :]]))
        for n in range(40)
    ]
    duplicates = [
        (100 + n, random_text(2, 50).upper() if n % 2 else random_text(2, 50))
        for n in range(30)
    ]
    unrelated = [(200 + n, random_text(n + 10, 30)) for n in range(20)]
    return [
        *near_duplicates,
        *duplicates,
        *unrelated,
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, random_text(3, 40_000)),
        *[(5, "one two")] * 3,
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b], 4)
    ]
    components = reference_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows
    )


def test_groups_match_reference_for_duplicates_near_duplicates_and_edge_cases(
    spark, rows
):
    groups = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == expected_groups(rows)
    assert sum(row.component_id == 10 for row in groups) > 30


def test_drop_near_duplicates_shuffles_text_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(stored(documents(spark, [(1, "one"), (2, "two")]))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_unrelated_texts_with_null_ids_are_kept_on_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        F.sha1(F.col("id").cast("string")).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("first"), F.max("text").alias("last")
    )
    colliding_texts = hash_groups_df.filter("first < last").first()[1:]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(None, text) for text in colliding_texts * 2])
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        colliding_texts
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    null_id_rows = [(None, random_text(2, 50)), (None, "a text that only this row has")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows + null_id_rows))
    ).cache()
    expected = {component for _, _, component in expected_groups(rows)}
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        [*expected, None], key=str
    )
    assert has_conflicting_columns(deduplicated_df)
