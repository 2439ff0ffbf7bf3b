"""A fastText-style document quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the
mean of its feature embeddings, which a softmax layer maps to a label. The table and the layer are trained jointly
with stochastic gradient descent. See Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import document_key_columns, numbered, unwrap_rows
from tripflow.llm.tasks import apply_arrow_udf
from tripflow.llm.words import iter_utf8_texts
from tripflow.sources.literals import create_small_dataframe

# Maximum document count and total size in bytes of the training sample. Documents are never truncated.
SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 24 << 20
THRESHOLD = 0.7

BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_GRAMS = (2, 3, 4)

_WORDS_AT_ONCE = 50_000
_END_OF_LINE = b"</s>"
# Fibonacci hashing: an odd number near 2**32 / golden ratio mixes every input bit into the upper bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and a softmax layer over the labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # The layer is linear, so it can be applied to the embedding table before mean pooling.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        mean_margins = np.zeros(len(texts))
        for text_idx, text in enumerate(iter_utf8_texts(texts)):
            total, count = np.sum(
                [
                    (margins.take(buckets).sum(), len(buckets))
                    for buckets in features(text)
                ],
                axis=0,
            )
            mean_margins[text_idx] = total / count
        return _softmax(
            np.stack([np.zeros(len(texts)), mean_margins], axis=1) + self.bias
        )[:, 1]


def features(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's features in chunks of bounded size. Case and punctuation are preserved.

    An end-of-line token is appended to every line, so even empty text has features. All bigrams of a repeated
    word share one bucket, which lets the model detect repetition of words not seen in training.
    """
    words = [*text.replace(b"\n", b" " + _END_OF_LINE + b" ").split(), _END_OF_LINE]
    # Carry the end of each chunk into the next to include n-grams that span the boundary.
    last_word_hash = np.empty(0, np.uint32)
    prefix = " "
    for start in range(0, len(words), _WORDS_AT_ONCE):
        chunk = words[start : start + _WORDS_AT_ONCE]
        word_hashes = np.fromiter(map(crc32, chunk), np.uint32, len(chunk))
        context_hashes = np.concatenate([last_word_hash, word_hashes])
        hashes = [
            word_hashes,
            np.where(
                context_hashes[:-1] == context_hashes[1:],
                0,
                context_hashes[:-1] * _HASH_MULTIPLIER + context_hashes[1:],
            ),
        ]
        chunk_text = prefix + b" ".join([*chunk, b""]).decode(errors="replace")
        ngram_hashes = code_points = np.frombuffer(
            chunk_text.encode("utf-32-le"), "<u4"
        )
        for size in range(2, max(CHARACTER_GRAMS) + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
            )
            if size in CHARACTER_GRAMS:
                hashes.append(ngram_hashes[max(len(prefix) - size + 1, 0) :])
        last_word_hash = word_hashes[-1:]
        prefix = chunk_text[1 - max(CHARACTER_GRAMS) :]
        yield np.concatenate(hashes) * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    epochs: int = 12,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on in-memory texts using per-example SGD in random order, with a learning rate that decays to zero."""
    rng = np.random.default_rng(seed)
    embeddings = (
        rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        / DIMENSIONS
    )
    weights = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = []
    for text in texts:
        buckets, counts = np.unique(
            np.concatenate(list(features(text))), return_counts=True
        )
        feature_bags.append((buckets, (counts / counts.sum()).astype(np.float32)))

    order = [
        example_idx
        for _ in range(epochs)
        for example_idx in rng.permutation(len(feature_bags))
    ]
    for step, example_idx in enumerate(order):
        (buckets, frequencies), step_size = feature_bags[example_idx], learning_rate * (
            1 - step / len(order)
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights + bias)
        error[labels[example_idx]] -= 1
        # Normalise the update so a step moves the mean embedding equally far regardless of the feature count.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), step_size * (weights @ error)
        )
        weights -= step_size * np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= 0.1 * step_size * error
    return QualityModel(embeddings, weights, bias)


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Train a classifier on a bounded sample of full documents. `labels` maps `doc_id` to a `label` of 0 or 1.

    Documents are sampled by a hash of their id, skipping any that would exceed the `sample_bytes` budget.
    Other label values and null ids are ignored, and conflicting labels resolve to 0. Null text is treated as
    empty. With no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(*sort_keys)
        .limit(sample_documents)
    )
    examples = numbered(
        documents.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = examples.select("row_id", "row.*")
    sizes = examples.select(
        "row_id",
        *document_key_columns(),
        F.zeroifnull(F.octet_length("text")).alias("size"),
    )
    selected_rows, remaining_bytes = [], sample_bytes
    for example in (
        sizes.orderBy(*sort_keys, "version").limit(sample_documents).collect()
    ):
        if example.size <= remaining_bytes:
            selected_rows.append((example.row_id, len(selected_rows)))
            remaining_bytes -= example.size
    sample_order = create_small_dataframe(
        documents.sparkSession, selected_rows, "row_id long, turn int"
    )
    sample = (
        examples.join(F.broadcast(sample_order), "row_id").toArrow().sort_by("turn")
    )
    return fit(list(iter_utf8_texts(sample["text"])), sample["label"].to_pylist())


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` for each row's full `text`, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Null text is scored as empty, and very long text is processed in chunks. Rows are scored independently,
    without a shuffle, so duplicates get the same score and empty input produces empty output. Other columns
    pass through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct("*").alias("row"))
    score = apply_arrow_udf(
        rows,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
        "row.text",
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return unwrap_rows(
        rows.withColumn("score", score), score=F.col("score"), predicted=predicted
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
