"""Tests that multiway differencing matches a reference implementation and that packing is lossless."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpora import documents, random_text, with_conflicting_columns
from tripflow.llm import queries
from tripflow.llm.balanced_packing import (
    pack_into_windows,
    multiway_differencing,
    pack_evenly,
)
from tripflow.queries.inputs import read


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.BYTE_TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.default_tokenizer(spark, queries.BYTE_TOKENIZER_FILE)


def reference_differencing_loads(sizes: list[int], num_windows: int) -> list[int]:
    partials = [
        (item, [0] * (num_windows - 1) + [size]) for item, size in enumerate(sizes)
    ]
    while len(partials) > 1:
        (partial_id, first), (_, second), *partials = sorted(
            partials, key=lambda p: (p[1][0] - p[1][-1], p[0])
        )
        partials.append(
            (
                partial_id,
                sorted(a + b for a, b in zip(first, reversed(second), strict=True)),
            )
        )
    return [load for load in partials[0][1] if load]


def validated_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous, within capacity and correctly padded, and return the lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for sequence in sequences.values():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and length <= capacity
        assert {piece.padding for piece in sequence} == {
            0 if length in [2**n for n in range(11)] else capacity - length
        }
        lengths.append(length)
    return lengths


@pytest.mark.parametrize("seed", range(30))
def test_multiway_differencing_matches_reference(seed):
    rng = random.Random(seed)
    sizes = rng.choices(range(1, rng.choice([4, 100])), k=rng.randint(1, 60))
    num_windows = rng.randint(1, 12)
    windows = multiway_differencing(sizes, num_windows)
    assert sorted(item for window in windows for item in window.items) == list(
        range(len(sizes))
    )
    assert all(
        window.load == sum(sizes[item] for item in window.items) for window in windows
    )
    assert sorted(window.load for window in windows) == reference_differencing_loads(
        sizes, num_windows
    )


def test_window_count_increases_only_when_capacity_is_exceeded():
    loads = [
        sorted(window.load for window in pack_into_windows([8, 7, 6, 5, 4], capacity))
        for capacity in (16, 15, 8)
    ]
    assert loads == [[14, 16], [8, 11, 11], [4, 5, 6, 7, 8]]
    assert pack_into_windows([], 8) == []
    with pytest.raises(ValueError, match="larger than a window"):
        pack_into_windows([9], 8)


def test_balanced_pieces_covers_each_token_once_with_low_padding_and_no_shuffle(
    spark, medium_data, ids_of, capsys
):
    ids_by_doc = {
        row.doc_id: np.array(ids_of(row.text), "<u4")
        for row in read(spark, medium_data, "documents").collect()
    }
    result = queries.balanced_pieces(spark, medium_data)
    pieces = sorted(result.collect())
    tokens_covered = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_covered[piece.doc_id],
            len(token_ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        tokens_covered[piece.doc_id] += piece.length
    assert tokens_covered == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        len(validated_sequence_lengths(pieces, 1024)) * 1024
        <= 1.005 * tokens_covered.total()
    )
    assert all(
        count <= len(ids_by_doc[doc_id]) // 1024 + 2
        for doc_id, count in Counter(p.doc_id for p in pieces).items()
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tokenizer, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, random_text(1, 30_000)),
        (5, "é 日本語 <|endoftext|>"),
        (6, "a" + " a" * 62),
    ]
    rows += [
        (None, "nobody's"),
        *[(7, "said thrice")] * 3,
        (7, "another"),
        *((10 + n, random_text(n, n)) for n in range(90)),
    ]
    packed = pack_evenly(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer,
        capacity=64,
        block_documents=16,
    )
    pieces = packed.collect()
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(actual) == Counter(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )
    assert sum(validated_sequence_lengths(pieces, 64)) == len(actual)


def test_documents_are_split_only_to_reduce_padding(spark, tokenizer):
    def pack_uniform_docs(tokens_per_doc: int, num_docs: int) -> tuple[int, list[int]]:
        docs = documents(
            spark, [(n, " a" * (tokens_per_doc - 1)) for n in range(num_docs)]
        ).coalesce(1)
        pieces = pack_evenly(docs, tokenizer, capacity=64).collect()
        return len(pieces), validated_sequence_lengths(pieces, 64)

    assert pack_uniform_docs(32, 6) == (6, [64] * 3)
    assert pack_uniform_docs(40, 8) == (16, [64] * 5)
    assert pack_uniform_docs(16, 1) == (1, [16])


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    docs = documents(
        spark, [(n % 20, random_text(n, n % 7)) for n in range(60)]
    ).coalesce(1)
    docs_asc, docs_desc = (
        docs.sortWithinPartitions("n_chars", ascending=asc).checkpoint()
        for asc in (True, False)
    )
    assert (
        pack_evenly(docs_asc, tokenizer, 32).collect()
        == pack_evenly(docs_desc, tokenizer, 32).collect()
    )
