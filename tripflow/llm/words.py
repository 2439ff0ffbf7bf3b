"""Word splitting and hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

HASH_SEED = 42
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# Fibonacci hashing constant: an odd number near 2**64 / golden ratio that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.size(split_words(text)).cast("long")


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, ready to `split()` into words. Nulls become empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of `size` consecutive words joined by spaces."""
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(size)), strict=False),
    )
    return np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        max(len(words) - size + 1, 0),
    )


def fast_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words with vectorized operations and return the hashes and the texts' offsets into them.

    The offsets mark the start of each text and the end of the last. Only a word's length and its first and
    last eight bytes are hashed, so equal hashes do not guarantee equal words.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = (ends - starts).astype(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    word_masks = ~np.uint64(0) >> (64 - 8 * np.minimum(lengths, 8))
    prefixes = uint64_view[starts] & word_masks
    suffixes = uint64_view[np.maximum(ends - 8, starts)] & word_masks
    text_offsets = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    return mix_bits(mix_bits(prefixes + lengths) + suffixes), text_offsets


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive word hashes."""
    hashes = word_hashes
    for offset in range(1, window_size):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    return mix_bits(hashes)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)
