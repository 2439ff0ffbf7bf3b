"""Tests that substring deduplication removes exactly the same words as a brute-force comparison of all windows."""

import itertools
import random

import numpy as np
import pytest

from corpora import (
    documents,
    has_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tripflow.llm import anchors
from tripflow.llm.anchors import winnow
from tripflow.llm.substrings import extend, remove_repeated_spans, find_repeated_spans
from tripflow.llm.words import fast_word_hashes, rolling_hashes, split_words


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    first_doc_by_window: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + window_size])] < doc_id
        )
        removed = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return sorted(results, key=str)


def collect_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    word_lists = (
        [word.decode() for word in (row.text or "").encode().split()] for row in rows
    )
    return sorted(
        (
            (r.doc_id, r.n_words, r.n_removed, words)
            for r, words in zip(rows, word_lists, strict=True)
        ),
        key=str,
    )


def test_identical_windows_select_the_same_anchor():
    hashes = np.random.default_rng(1).integers(0, 5, 300).astype(np.uint64)
    anchor_positions = set(winnow(hashes, 8).tolist())
    assert anchor_positions == {
        start + int(hashes[start : start + 8].argmin()) for start in range(293)
    }
    assert winnow(hashes[:7], 8).size == 0


def test_shingle_hash_depends_only_on_its_words():
    texts = [
        b"",
        b"a b",
        b" a\x0b b\nc ",
        b"one",
        b"a-word-of-many-bytes c a b",
        b"\t",
        b"a-word-of-many-bytes\rc",
    ]
    shingles = [list(itertools.pairwise(text.split())) for text in texts]
    word_hashes, offsets = fast_word_hashes(texts)
    hashes = [
        rolling_hashes(word_hashes[start:end], 2)
        for start, end in itertools.pairwise(offsets)
    ]
    pairs = {
        pair
        for doc_shingles, doc_hashes in zip(shingles, hashes, strict=True)
        for pair in zip(doc_shingles, doc_hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) == 4
    assert rolling_hashes(fast_word_hashes([b"", b"too short"])[0], 6).size == 0


def test_spark_word_splitting_matches_python(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        " a\tb\nc\x0bd\x0ce\r\nf  ",
        "no\xa0break\x85next\x1cfile\u2003em é",
    ]
    actual = (
        documents(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(split_words("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [w.decode() for w in (text or "").encode().split()] for text in texts
    ]


def test_extends_matches_in_both_directions_and_ignores_false_positive_seeds():
    doc_words = [None, *"abcdexfg", None]
    source_words = [None, *"zbcdeyfg", None]
    assert list(extend(doc_words, source_words, [3, 4, 7], 2)) == [(2, 6), (7, 9)]
    assert list(extend(doc_words, source_words, [5], 2)) == []


@pytest.mark.parametrize(
    ("vocabulary", "size", "anchor", "crowd"),
    [(2, 13, 6, 9999), (4, 6, 2, 9999), (2, 13, 6, 2), (4, 6, 2, 16), (7, 4, 4, 1)],
)
def test_dedup_is_exact_when_small_vocabulary_matches_most_seeds_to_wrong_source(
    spark, monkeypatch, vocabulary, size, anchor, crowd
):
    monkeypatch.setattr(anchors, "CROWDED_SEEDS", crowd)
    rng = random.Random(vocabulary)
    rows = [
        (doc_id, random_text(doc_id, rng.randrange(90), vocabulary))
        for doc_id in rng.sample(range(-50, 500), 70)
    ]
    assert collect_results(
        remove_repeated_spans(documents(spark, rows), size, anchor)
    ) == brute_force_dedup(rows, size)


def test_dedup_handles_duplicates_near_duplicates_and_edge_cases(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    edited_text = " ".join(
        "changed" if position % 17 == 0 else word
        for position, word in enumerate(long_text.split()[:3000])
    )
    unique_text = f"  Kept\tas it is, naïve 日本語\x0b{random_text(3, 40)}\n"
    rows = [
        (1, long_text),
        (2, edited_text),
        (3, long_text),
        (4, unique_text),
        (5, None),
        (6, ""),
        (7, " \n"),
        (None, long_text),
    ]
    rows += [
        (doc_id, f"{random_text(doc_id, 5)}\n{passage} {random_text(-doc_id - 900, 5)}")
        for doc_id in range(10, 200)
    ]
    rows += [
        (300, passage),
        (300, passage),
        (300, random_text(4, 20)),
        (300, random_text(4, 20) + " more"),
        (301, random_text(4, 20)),
    ]
    rows += [
        (400, " ".join(passage.split()[:12])),
        (401, "la " * 700),
        (402, "la " * 13),
        (403, random_text(5, 20) * 2),
    ]
    result_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    assert collect_results(result_df) == brute_force_dedup(rows, 13)
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert (texts[4], texts[5], texts[7], texts[3]) == (unique_text, None, " \n", "")
    assert texts[11] == f"{random_text(11, 5)}\n{random_text(-911, 5)}"
    assert has_conflicting_columns(result_df)


def test_adjacent_spans_from_different_sources_are_merged(spark):
    first_text = random_text(1, 700)
    second_text = random_text(2, 20)
    rows = [
        (1, first_text),
        (2, second_text),
        (3, f"new {first_text} {second_text} new {second_text}"),
    ]
    spans = (
        find_repeated_spans(documents(spark, rows))
        .select("doc_id", "start", "end")
        .collect()
    )
    assert sorted(spans) == [(3, 1, 721), (3, 722, 742)]


def test_rejects_anchor_longer_than_minimum_span(spark):
    with pytest.raises(ValueError, match="anchor"):
        find_repeated_spans(documents(spark, []), 4, 5)
