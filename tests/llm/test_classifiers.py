"""Tests for language identification and quality scoring on held-out documents and edge cases."""

import random
import re
import string
from functools import reduce
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpora import (
    documents,
    has_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tripflow.llm import language, quality, queries
from tripflow.llm.automata import Stretches, build_automaton
from tripflow.queries.inputs import read
from tripflow.sources.literals import create_small_dataframe

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["sch", "ei", "ün", "ber"],
    "cc": ["да", "но", "ли", "ст"],
}


def random_language_text(lang: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_phrase_count(text: bytes, exemplar: bytes) -> int:
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.mark.parametrize("seed", range(10))
def test_automaton_parses_into_longest_matches(seed):
    rng = random.Random(seed)
    exemplar = bytes(rng.choices(b"abc ", k=300)) + b"xy" * 700
    texts = [
        bytes(rng.choices(b"aaabbbccc  z", k=size))
        for size in (0, 1, 200, 511, 512, 513, 3000)
    ]
    # Parses of periodic text never resynchronise, and the exemplar itself is a single match spanning many chunks.
    texts += [b"xy" * 4000, b"abc" * 1000, exemplar]
    phrase_counts = build_automaton(exemplar).phrases(Stretches.of(texts))
    assert phrase_counts.tolist() == [
        reference_phrase_count(text, exemplar) for text in texts
    ]


def test_automaton_stays_compact_with_large_alphabet():
    exemplar = bytes(random.Random(0).choices(range(32, 256), k=20_000))
    automaton = build_automaton(exemplar)
    assert automaton.slots.nbytes < 20 * len(exemplar)
    assert automaton.phrases(Stretches.of([exemplar, exemplar[::-1]]))[
        1
    ] == reference_phrase_count(exemplar[::-1], exemplar)


def test_language_predictions_match_reference_parse_of_full_texts(spark, small_data):
    def normalise(text: str) -> bytes:
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())

    docs = read(spark, small_data, "documents")
    sample = sorted(language.sample_training_texts(docs, sample_documents=3).collect())
    assert {row.text for row in sample} <= {row.text for row in docs.collect()}
    exemplars = {
        lang: normalise(" ".join(row.text for row in sample if row.lang == lang))
        for lang, *_ in sample
    }
    predictions = language.identify_languages(
        docs, language.train_language_model(docs, sample_documents=3)
    )
    for row in predictions.filter("doc_id % 8 = 0").collect():
        phrase_costs = np.log2([len(exemplar) + 256 for exemplar in exemplars.values()])
        bits = phrase_costs * [
            reference_phrase_count(normalise(row.text), exemplar)
            for exemplar in exemplars.values()
        ]
        bits += (phrase_costs.max() - phrase_costs) * [
            len(normalise(row.text).translate(None, exemplar))
            for exemplar in exemplars.values()
        ]
        score = 1 / np.exp((bits.min() - bits) / phrase_costs.max()).sum()
        assert (row.lang_pred, row.score) == (
            list(exemplars)[bits.argmin()],
            pytest.approx(score),
        )


def test_language_model_trains_on_both_ends_of_long_text_and_breaks_ties_by_label(
    spark,
):
    padded_text = f"{random_language_text('bb', 1)} {'1234567890 ' * 20_000} {random_language_text('cc', 1)}"
    model = language.train_language_model(
        documents(
            spark, [(1, padded_text, "x"), (2, "kato", "tied2"), (3, "kato", "tied1")]
        )
    )
    docs = documents(
        spark,
        [
            (1, random_language_text("bb", 2)),
            (2, random_language_text("cc", 2)),
            (3, "kato " * 20),
        ],
    )
    actual = [
        (row.lang_pred, round(row.score, 2))
        for row in sorted(language.identify_languages(docs, model).collect())
    ]
    assert actual == [("x", 1), ("x", 1), ("tied1", 0.5)]


def test_identifies_two_hundred_languages(spark):
    # Synthetic languages, each with its own 30-word vocabulary.
    def generate_text(lang: int, seed: int) -> str:
        rng = random.Random(lang)
        vocabulary = [
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(30)
        ]
        return " ".join(random.Random(seed).choices(vocabulary, k=60))

    train_docs = documents(
        spark, [(n, generate_text(n % 200, n), f"l{n % 200}") for n in range(1600)]
    )
    assert (
        language.sample_training_texts(train_docs).count() == language.TOTAL_DOCUMENTS
    )
    test_docs = documents(
        spark, [(n, generate_text(n, 5000 + n), f"l{n}") for n in range(200)]
    )
    predictions = language.identify_languages(
        test_docs, language.train_language_model(train_docs)
    )
    assert predictions.filter("lang = lang_pred").count() == 200


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    predictions = queries.language_predictions(spark, medium_data).join(
        read(spark, medium_data, "documents"), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    accuracy, min_score, max_score = (
        predictions.filter("held_out")
        .agg(F.avg(is_correct), F.min("score"), F.max("score"))
        .first()
    )
    assert accuracy >= 0.97
    assert 0 <= min_score <= max_score <= 1


def test_language_identification_handles_edge_cases(spark):
    train_rows = [
        (n, random_language_text(lang, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    model = language.train_language_model(
        documents(spark, [*train_rows, (50, "unlabelled", None), (51, None, "zz")])
    )
    assert list(model.automata) == list(SYLLABLES)
    # The long text starts in one language but is mostly in another.
    long_text = (
        random_language_text("aa", 1, 2000)
        + " "
        + random_language_text("bb", 2, 100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … ½"),
        (4, long_text),
        (None, random_language_text("cc", 99).upper(), "aa"),
        (5, "日本語"),
    ]
    rows += [(6, random_language_text("aa", 98), None, None)] * 2
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("stale")
    )
    predictions = language.identify_languages(docs, model).cache()
    actual = {
        row.doc_id: (row.lang_pred, round(row.score, 1))
        for row in predictions.collect()
    }
    assert actual.pop(5)[1] < language.MIN_SCORE
    assert actual == {
        1: ("und", 0),
        2: ("und", 0),
        3: ("und", 0),
        4: ("bb", 1),
        None: ("cc", 1),
        6: ("aa", 1),
    }
    assert has_conflicting_columns(predictions)
    filtered_docs = language.filter_by_language_score(docs, model)
    assert filtered_docs.schema == docs.schema
    assert sorted((row.doc_id for row in filtered_docs.collect()), key=str) == [
        4,
        6,
        6,
        None,
    ]


def test_duplicates_do_not_affect_language_model(spark):
    distinct_rows = [
        (n, random_language_text(lang, n), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ] + [(120, random_language_text("cc", 0), "cc")]
    duplicates = [
        (1000 + n, *distinct_rows[0][1:]) for n in range(3000)
    ] + distinct_rows[-1:] * 3000
    baseline_model, model_with_duplicates = (
        language.train_language_model(documents(spark, rows), sample_documents=10)
        for rows in (distinct_rows, distinct_rows + duplicates)
    )
    assert list(model_with_duplicates.automata) == list(SYLLABLES)
    assert all(
        np.array_equal(
            model_with_duplicates.automata[lang].slots,
            baseline_model.automata[lang].slots,
        )
        for lang in SYLLABLES
    )


def test_training_without_labels_raises_unless_no_text_has_letters(spark):
    with pytest.raises(language.NoLabelsError):
        language.train_language_model(
            documents(spark, [(1, "some words", None), (2, "123", "en")])
        )
    docs = documents(spark, [(1, "123", None)])
    assert language.identify_languages(
        docs, language.train_language_model(docs)
    ).first()[-2:] == ("und", 0)


def reference_features(text: str) -> list[int]:
    def combine_hashes(*values: int) -> int:
        return reduce(lambda acc, value: (acc * 0x9E3779B1 + value) % 2**32, values)

    words = [
        word for line in text.encode().split(b"\n") for word in [*line.split(), b"</s>"]
    ]
    unigrams = [crc32(word) for word in words]
    code_points = [ord(char) for char in f" {b' '.join(words).decode()} "]
    bigrams = [
        0 if first == second else combine_hashes(first, second)
        for first, second in pairwise(unigrams)
    ]
    char_ngrams = [
        combine_hashes(*code_points[start : start + size])
        for size in (2, 3, 4)
        for start in range(len(code_points) - size + 1)
    ]
    return [
        combine_hashes(hashed, 0) >> (32 - quality.BUCKET_BITS)
        for hashed in unigrams + bigrams + char_ngrams
    ]


def test_quality_scores_match_softmax_of_mean_embedding(spark):
    model = quality.fit(
        [random_text(n, 9).encode() + b" !!" * 9 * (n % 2) for n in range(60)],
        [1, 0] * 30,
    )
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    "",
                    "a",
                    "b b b\n\nc",
                    "é 日本語 😀!!",
                    random_text(1, 9),
                    random_text(2, 3000),
                ]
            )
        ),
    )
    scored = quality.score_quality(docs, model).collect()
    for row in scored:
        hidden = (
            model.embeddings[reference_features(row.text)].astype(float).mean(axis=0)
        )
        exp_logits = np.exp(hidden @ model.weights + model.bias)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)
    assert len({round(row.score, 3) for row in scored}) > 3


def test_quality_pass_rates_on_held_out_documents(spark, medium_data):
    scored = queries.quality_scores(spark, medium_data).join(
        read(spark, medium_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored.filter("held_out").groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert pass_rates[1] >= 0.95
    assert pass_rates[0] <= 0.15


def test_quality_scoring_handles_edge_cases(spark):
    # Simulate low-quality text with upper case and exclamation marks.
    def generate_spam(seed: int, num_words: int = 40) -> str:
        return random_text(seed, num_words).upper().replace(" ", "!! ")

    train_rows = [
        (n, generate_spam(n) if n % 2 else random_text(n, 40)) for n in range(60)
    ] + [(60, None), (None, "x")]
    labels = [(n, 1 - n % 2) for n in range(61)] + [
        (0, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    model = quality.train_quality(
        documents(spark, train_rows),
        create_small_dataframe(spark, labels, "doc_id long, label int"),
    )
    # The long text has a high-quality prefix but is mostly spam.
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(70, 3000) + generate_spam(71, 120_000)),
        (None, generate_spam(72)),
        *[(4, random_text(73, 40))] * 2,
    ]
    scored = quality.score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).cache()
    scored_by_id = {row.doc_id: row for row in scored.collect()}
    assert 0 <= scored_by_id[1].score == scored_by_id[2].score <= 1
    assert [scored_by_id[doc_id].predicted for doc_id in (3, None, 4)] == [0, 0, 1]
    assert scored.count() == len(rows)
    assert has_conflicting_columns(scored)


def test_quality_model_trains_on_full_texts_within_sample_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, labels: sorted(map(len, texts)))
    docs = documents(
        spark,
        [(1, "a" * 50_000), (2, "b" * 10), (3, "c" * 90_000), (4, None), (2, "b" * 10)],
    )
    doc_labels = create_small_dataframe(
        spark, [(n, n % 2) for n in range(1, 5)], "doc_id long, label int"
    )
    assert quality.train_quality(docs, doc_labels) == [0, 10, 10, 50_000, 90_000]
    assert quality.train_quality(docs, doc_labels, sample_bytes=60_000) == [
        0,
        10,
        10,
        50_000,
    ]
    assert len(quality.train_quality(docs, doc_labels, sample_documents=2)) == 2


def test_quality_model_detects_repetition_of_unseen_words():
    def generate_repeated_words(seed: int) -> bytes:
        return " ".join(
            word for word in random_text(seed, 5).split() for _ in range(8)
        ).encode()

    model = quality.fit(
        [
            generate_repeated_words(n) if n % 2 else random_text(n, 40).encode()
            for n in range(200)
        ],
        [1, 0] * 100,
    )
    repetitive_score, clean_score = model.scores(
        pa.array([generate_repeated_words(1001), random_text(1002, 40).encode()])
    )
    assert repetitive_score < 0.3 and clean_score > 0.7


@pytest.mark.parametrize("words_at_once", [1, 2, 7])
def test_features_are_independent_of_chunk_size(monkeypatch, words_at_once):
    text = f"a b b é 日本語\n{random_text(1, 30)}\n\nx".encode()
    (expected,) = quality.features(text)
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", words_at_once)
    assert sorted(np.concatenate(list(quality.features(text)))) == sorted(expected)


def test_quality_score_is_one_half_with_empty_training_set():
    assert quality.fit([], []).scores(pa.array(["anything", None])).tolist() == [
        0.5,
        0.5,
    ]
