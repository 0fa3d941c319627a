"""Word tokenization on ASCII whitespace, and fingerprinting of word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgescan.llm.arrays import (
    to_arrow_strings,
    flatten_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))


def count_words(text: Column) -> Column:
    """Return the word count, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    # In Java, \s matches ASCII whitespace. Skip single spaces, by far the most common case.
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )


class WordBatch:
    """A tokenized batch of texts with batch-wide word indices. Null texts have no words.

    Text ``t`` spans word indices ``first[t]:first[t + 1]`` and bytes
    ``data[bounds[t]:bounds[t + 1]]``, where the last byte is an appended space.
    """

    def __init__(self, texts: pa.Array) -> None:
        empty, space = pa.array([b"", b" "], pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        self.data, self.bounds = flatten_strings(
            pc.binary_join_element_wise(filled, empty, space)
        )
        self._in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and start word indices of each ``length``-word window within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return lengths_to_segment_ids(window_counts), concat_ranges(
            self.first[:-1], window_counts
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the word IDs and the vocabulary they index."""
        strings = to_arrow_strings(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class Fingerprints:
    """Computes the Karp-Rabin fingerprint of any span of encoded words in constant time."""

    def __init__(self, word_ids: np.ndarray, vocabulary: pa.Array) -> None:
        powers = np.cumprod(np.full(len(word_ids), ODD_MULTIPLIER))
        self._sums = np.zeros(len(word_ids) + 1, np.uint64)
        np.cumsum(hash_strings(vocabulary)[word_ids] * powers, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.full(len(word_ids) + 1, _INVERSE_MULTIPLIER)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each half-open span, which depends only on its words."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
