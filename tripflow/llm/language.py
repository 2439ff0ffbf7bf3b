"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest match in a language's reference text. The better the language
fits, the longer the matches and the fewer the phrases. The phrase count times the logarithm of the reference
length estimates the text's code length in bits for that language. See Ziv and Merhav, "A Measure of Relative
Entropy between Individual Sequences", 1993. Matches are found with one suffix automaton per reference text.

A byte missing from a reference text costs as much as one phrase of the longest reference text. Without this
penalty, text in an unknown script would be classified as the language with the least training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.automata import Automaton, Stretches, build_automaton
from tripflow.llm.rows import deduplicate_by_key, unwrap_rows
from tripflow.llm.tasks import (
    apply_arrow_udf,
    map_groups,
    pack_arrays,
    slice_by_bytes,
    stored,
    stores_result,
    unpack_arrays,
)
from tripflow.llm.words import iter_utf8_texts

UNDETERMINED = "und"
# Maximum number of training documents per language and in total. Documents are never truncated.
SAMPLE_DOCUMENTS = 32
TOTAL_DOCUMENTS = 1024
MIN_SCORE = 0.5

_BYTES_AT_ONCE = 4 << 20
# Approximate memory overhead of parsing one text, even an empty one.
_BYTES_PER_TEXT = 512
_LETTER_PATTERN = r"\p{L}"
_SPACE_BYTE = 32
# Map ASCII digits, punctuation and control characters to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)


class NoLabelsError(ValueError):
    """Raised when none of the training texts has a language label."""


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language, sorted by name, and each language's cost per phrase in bits."""

    automata: dict[str, Automaton]
    bits_per_phrase: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and likelihood of the language with the shortest code length for each text."""
        bits = np.zeros((len(texts), len(self.automata)))
        for batch_slice in slice_by_bytes(texts, _BYTES_AT_ONCE, _BYTES_PER_TEXT):
            bits[batch_slice] = self._bits(
                [
                    normalise_text(text)
                    for text in iter_utf8_texts(pc.utf8_lower(texts[batch_slice]))
                ]
            )
        # The estimate is only accurate to about one phrase, so a one-phrase margin maps to odds of e to 1.
        excess_phrases = (
            bits - bits.min(axis=1, keepdims=True)
        ) / self.bits_per_phrase.max()
        return bits.argmin(axis=1), 1 / np.exp(-excess_phrases).sum(axis=1)

    def _bits(self, texts: list[bytes]) -> np.ndarray:
        chunks = Stretches.of(texts)
        automata = self.automata.values()
        phrase_counts = np.column_stack(
            [automaton.phrases(chunks) for automaton in automata]
        )
        byte_counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ],
            float,
        )
        unknown_counts = byte_counts @ np.column_stack(
            [automaton.restarts == 0 for automaton in automata]
        )
        return (
            phrase_counts - unknown_counts
        ) * self.bits_per_phrase + unknown_counts * self.bits_per_phrase.max()


def normalise_text(text: bytes) -> bytes:
    """Pad the text with spaces and collapse each run of non-letter ASCII characters into a single space."""
    symbols = np.frombuffer(
        b" " + text.translate(_NORMALISATION_TABLE) + b" ", np.uint8
    )
    is_letter = symbols != _SPACE_BYTE
    return b" " + symbols[1:][is_letter[1:] | is_letter[:-1]].tobytes()


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    total_documents: int = TOTAL_DOCUMENTS,
) -> LanguageModel:
    """Train a model on the `text` and `lang` from `sample_training_texts`, building the automata on the executors.

    Raises `NoLabelsError` if some texts contain letters but none of those is labelled. If no text contains a
    letter, there is nothing to identify and an empty model is returned.
    """
    # Training is CPU-heavy relative to input size, so set the partition count to stop Spark coalescing by size.
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    sample = sample_training_texts(
        labelled, sample_documents, total_documents
    ).repartition(num_partitions, "lang")
    model_rows = sorted(
        map_groups(
            sample,
            ["lang"],
            _train_automaton,
            "lang string, size long, automaton binary",
        ).collect()
    )
    if (
        not model_rows
        and not labelled.filter(F.col("text").rlike(_LETTER_PATTERN)).isEmpty()
    ):
        raise NoLabelsError(
            "No text with a letter has a language label, so no language can be learned."
        )
    automata = {
        row.lang: Automaton(**unpack_arrays(row.automaton)) for row in model_rows
    }
    return LanguageModel(automata, np.log2([row.size + 256 for row in model_rows]))


def sample_training_texts(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    total_documents: int = TOTAL_DOCUMENTS,
) -> DataFrame:
    """Sample untruncated training texts, returning `lang`, `text` and `turn` (the rank within the language).

    Sampling is by text hash, so ids and duplicates do not affect it. Languages are sampled round-robin, most
    frequent first, up to `sample_documents` each and `total_documents` overall. A language is omitted only if it
    is outside the `total_documents` most frequent. Rows without a label or without a letter are skipped.
    """
    texts = labelled.select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        F.xxhash64("text").alias("draw"),
    )
    sampled = texts.join(
        F.broadcast(_select_sample_hashes(texts, sample_documents, total_documents)),
        ["lang", "draw"],
    )
    return deduplicate_by_key(sampled.select("lang", "turn", "text"), ["lang", "turn"])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1 to each row, based only on its full `text`.

    Texts that are null or contain no letter get `und` and 0, as do all texts if the model is empty. Ties are
    broken by language name. Rows are scored independently, without a shuffle, so duplicates get the same
    prediction and empty input produces empty output. Even a very long text is scored as a single end-to-end
    parse. Other columns pass through.
    """
    rows = documents.select(F.struct("*").alias("row"))
    if not model.automata:
        return unwrap_rows(rows, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    languages = pa.array(list(model.automata))

    def predict(texts: pa.Array) -> pa.Array:
        lang_indices, scores = broadcast_model.value.predict(texts)
        return pa.StructArray.from_arrays(
            [languages.take(lang_indices), pa.array(scores)], ["lang", "score"]
        )

    predictions = rows.withColumn(
        "found",
        apply_arrow_udf(
            rows, predict, "struct<lang: string, score: double>", "row.text"
        ),
    )
    has_letter = F.col("row.text").rlike(_LETTER_PATTERN)
    return unwrap_rows(
        predictions,
        lang_pred=F.when(has_letter, F.col("found.lang")).otherwise(UNDETERMINED),
        score=F.when(has_letter, F.col("found.score")).otherwise(0.0),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the input rows, unchanged, whose language is identified with a score of at least `min_score`."""
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    return unwrap_rows(
        predictions.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


@stores_result
def _select_sample_hashes(
    texts: DataFrame, sample_documents: int, total_documents: int
) -> DataFrame:
    valid_texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashes = stored(valid_texts.select("lang", "draw").distinct())
    return (
        hashes.withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= sample_documents)
        .join(hashes.groupBy("lang").count(), "lang")
        .orderBy("turn", F.desc("count"), "lang")
        .limit(total_documents)
    )


def _train_automaton(sample: pa.Table) -> pa.Table:
    reference_text = normalise_text(
        b" ".join(iter_utf8_texts(pc.utf8_lower(sample.sort_by("turn")["text"])))
    )
    serialised = pack_arrays(**vars(build_automaton(reference_text)))
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "size": [len(reference_text)],
            "automaton": [serialised],
        }
    )
