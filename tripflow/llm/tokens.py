"""Tokenize text on the executors using a `tokenizers` JSON file."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.tasks import apply_arrow_udf, slice_by_bytes

# A worker clears its word cache once it exceeds this many entries (about 40 bytes each).
REMEMBERED_WORDS = 2_000_000
_BYTES_AT_ONCE = 4 << 20
_ENCODE_BATCH_SIZE = 2048
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SPACING_PROBES = (
    "It's one, two.  Three\tfour\n\nfive 12 34\r\n",
    " a \x0b b \x0c c's ' d",
    "été à ! ? 日本 語",
)
# Two-byte UTF-8 characters with this lead byte or higher are never whitespace.
_LATIN_UTF8_LEAD_BYTE = 0xC3


class Encoder:
    """Encode texts to token IDs, exactly matching the tokenizer's output without special tokens.

    Tokenizers that drop whitespace encode each word independently; byte-level tokenizers do the same for each
    word plus its leading space. In both cases only uncached words are tokenized, which is several times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self.by_word = self._agrees(pc.ascii_split_whitespace)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not self._tokenizer.normalizer
        )
        self.by_spaced_word = is_byte_level and self._agrees(_split_before_spaces)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token IDs in input order, in batches of a few megabytes. Null texts produce empty lists."""
        texts = texts.cast(pa.string()).fill_null("")
        split_fn = (
            pc.ascii_split_whitespace
            if self.by_word
            else _split_before_spaces if self.by_spaced_word else None
        )
        for batch_slice in slice_by_bytes(texts, _BYTES_AT_ONCE):
            yield (
                self._by_word(split_fn(texts[batch_slice]))
                if split_fn
                else self._whole(texts[batch_slice])
            )

    def _agrees(self, split_fn: Callable[[pa.Array], pa.ListArray]) -> bool:
        probes = pa.array(_SPACING_PROBES)
        return self._by_word(split_fn(probes)).equals(self._whole(probes))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        def iter_token_ids() -> Iterator[list[int]]:
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
                batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
                yield from (
                    enc.ids
                    for enc in self._tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        return pa.array(iter_token_ids(), _TOKEN_IDS_TYPE, size=len(texts))

    def _by_word(self, words: pa.ListArray) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        dict_encoded = words.flatten().dictionary_encode()
        # Look up cached words in the batch's dictionary so the hash table is built on the smaller side.
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._whole(dict_encoded.dictionary.take(cache_misses))]
        )
        self._words = pa.concat_arrays(
            [self._words, dict_encoded.dictionary.take(cache_misses)]
        )

        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is known to follow a non-whitespace character."""
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data_buffer = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= data[:-1] >= _LATIN_UTF8_LEAD_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & (data[1:] == 0x20)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer broadcast to the executors. `version` combines the file stem and a content hash."""

    version: str
    definition: Broadcast

    def encoder(self) -> Encoder:
        """Return this worker's encoder, which is cached across tasks."""
        if self.version not in _encoder_cache:
            _encoder_cache[self.version] = Encoder(self.definition.value)
        return _encoder_cache[self.version]


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> BroadcastTokenizer:
    """Read a tokenizer's JSON file (a few megabytes) and broadcast it. Executors need no access to the path."""
    content = Path(path).read_bytes()
    version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}"
    return BroadcastTokenizer(version, spark.sparkContext.broadcast(content.decode()))


def token_count(documents: DataFrame, tokenizer: BroadcastTokenizer) -> Column:
    """Return the number of tokens in each document's `text`, or 0 if it is null."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            token_ids.value_lengths() for token_ids in tokenizer.encoder().encode(texts)
        ]
        return pa.chunked_array(counts, pa.int32()).combine_chunks().cast(pa.int64())

    return apply_arrow_udf(documents, count_tokens, "long", "text")
