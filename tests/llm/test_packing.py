"""Tests that token IDs match the reference tokenizer and that sequence packing follows best-two-fit."""

import json
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpora import (
    documents,
    has_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tripflow.llm import tokens
from tripflow.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack,
)
from tripflow.llm.queries import TOKENIZER_FILE, default_tokenizer
from tripflow.sources.literals import create_small_dataframe

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
# Synthetic texts covering whitespace, symbols and scripts that word splitting could mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's WE'LL 'tis ''s x'S don't...",
    "é ́a ΟΔΟΣ İi ß ǅ no-break em\x1cfile\x85next​zero",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "12345 3.14, ½ x² end. End, end., 日本語 😀😀 \x00 nul",
    "long" * 3000,
]


def reference_bin_loads(sizes: list[int], capacity: int) -> list[int]:
    remaining, loads = sorted(sizes, reverse=True), []
    while remaining:
        bin_items = []
        for size in list(remaining):
            if sum(bin_items) + size <= capacity:
                bin_items.append(size)
                remaining.remove(size)
        free_capacity = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= free_capacity
        ]
        if pairs and len(bin_items) > 1:
            pair = max(pairs, key=lambda candidate: (sum(candidate), -candidate[0]))
            remaining = sorted(
                (Counter([*remaining, bin_items.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            bin_items += pair
        loads.append(sum(bin_items))
    return loads


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 500)
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices("abEÉéß'.,! \n1<|ΣsŚ", k=40)) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(random_text(seed, 60, 300) for seed in range(20)),
    ]
    encoder = tokens.Encoder((TOKENIZER_DIR / name).read_text())
    reference = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    actual = [
        ids for chunk in encoder.encode(pa.array(texts)) for ids in chunk.to_pylist()
    ]
    assert actual == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (encoder.by_word, encoder.by_spaced_word) == (by_word, not by_word)


@pytest.mark.parametrize("splits_words", [True, False])
def test_byte_level_ids_match_reference_for_whitespace_variants(splits_words):
    config = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_text())
    rng = random.Random(1)
    config["pre_tokenizer"]["use_regex"] = splits_words
    fragments = [
        *"   \n\t\x1f\x7f\x85\xa0\u2003\u3000aéя日😀1.'",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    encoder = tokens.Encoder(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))
    for batch in (texts, texts[:1]):
        actual = [
            ids
            for chunk in encoder.encode(pa.array(["skipped", *batch])[1:])
            for ids in chunk.to_pylist()
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
    assert encoder.by_spaced_word == splits_words


def test_best_two_fit_swaps_smallest_item_for_two_smaller_items():
    assert list(best_two_fit(np.bincount([5, 4, 3, 2], minlength=11))) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1}, 1),
    ]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_per_item_reference(seed):
    rng = random.Random(seed)
    sizes = rng.choices(rng.sample(range(1, 41), 7), k=60)
    bins = [
        bin_items
        for bin_items, count in best_two_fit(np.bincount(sizes, minlength=41))
        for _ in range(count)
    ]
    assert sum(bins, Counter()) == Counter(sizes)
    assert [sum(bin_items.elements()) for bin_items in bins] == reference_bin_loads(
        sizes, 40
    )


def test_packed_sequences_contain_every_document_without_gaps(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((10 + n, random_text(n, n)) for n in range(80)),
        *[(99, "said thrice")] * 3,
        (None, "x"),
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        default_tokenizer(spark),
        capacity=64,
    )
    packed_df = pack(with_conflicting_columns(pieces_df), capacity=64).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    reference, expected = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE)), []
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (r.doc_id, r.piece, r.start, sequences[r.sequence_id][r.offset :][: r.length])
        for r in packed_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    total_tokens = sum(len(ids) for *_, ids in expected)
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= total_tokens / 64 + 2
    assert has_conflicting_columns(packed_df)


def test_unpackable_pieces_get_null_sequence_id_and_offset(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([3, None, 0, 9])]
    packed_df = pack(
        create_small_dataframe(spark, rows, "doc_id long, piece int, length long"),
        capacity=8,
    )
    assert sorted(packed_df.collect()) == [
        (*rows[0], 0, 0),
        *((*row, None, None) for row in rows[1:]),
    ]
