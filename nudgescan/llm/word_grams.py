"""Feature hashing of word n-grams and skip-grams for a batch of texts."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nudgescan.llm.arrays import (
    to_arrow_strings,
    run_start_mask,
    flatten_strings,
    run_lengths,
)
from nudgescan.llm.words import ODD_MULTIPLIER, WordBatch, hash_strings

# The lower half of the feature space is reserved for unigrams, so the far more numerous n-grams in
# the upper half cannot collide with them.
FEATURE_BITS = 22
FEATURE_COUNT = 2**FEATURE_BITS
# Word prefixes of these lengths are also features, so inflected forms share learned weights.
STEM_LENGTHS = (4, 5, 6, 7)
# Word offsets for bigrams, trigrams, and skip-bigrams with gaps of one and two words.
NGRAM_OFFSETS = ((0, 1), (0, 1, 2), (0, 2), (0, 3))

_HALF_FEATURE_COUNT = FEATURE_COUNT // 2
_NGRAM_WEIGHT = 0.5
# Length normalization: a word that occurs once in a text of typical length has the value 1.
# Lengths are padded to keep feature values bounded for very short texts.
_TYPICAL_WORDS = 250
_PADDING_WORDS = 30
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "“”„‘’«»‹›…–—¿¡、。，！？"


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row and then by feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Compute hashed features over each full text, ignoring case and punctuation.

    If ``feature_mask`` is given, only the features it selects are returned. Values are
    ``1 + log(count)``, normalized by the square root of the text length.
    """
    data, offsets = flatten_strings(texts.fill_null(""))
    words = WordBatch(
        to_arrow_strings(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )
    text_ids = words.owners()
    keys = []
    for width, features in _iter_gram_features(words):
        in_text = text_ids[: len(features)] == text_ids[width - 1 :]
        idx = np.flatnonzero(
            in_text if feature_mask is None else in_text & feature_mask[features]
        )
        keys.append(text_ids[idx] << FEATURE_BITS | features[idx])
    keys = np.sort(np.concatenate(keys))
    is_run_start = run_start_mask(keys)
    rows = keys[is_run_start] >> FEATURE_BITS
    features = keys[is_run_start] & FEATURE_COUNT - 1
    scales = np.sqrt(
        (_TYPICAL_WORDS + _PADDING_WORDS) / (words.counts + _PADDING_WORDS)
    )
    values = (1 + np.log(run_lengths(is_run_start))) * scales[rows]
    return SparseFeatures(
        rows,
        features,
        np.where(features < _HALF_FEATURE_COUNT, values, values * _NGRAM_WEIGHT),
    )


def _iter_gram_features(words: WordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram type, yield its width in words and the feature index at each start word."""
    word_ids, vocabulary = words.encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(vocabulary.view(pa.large_string())), _OTHER_PUNCTUATION
    )
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        features = _hash_to_feature_index(
            hash_strings(stems.dictionary) + np.uint64(length)
        )
        yield 1, features[stems.indices.to_numpy()][word_ids]
    hashes = hash_strings(normalized)[word_ids]
    yield 1, _hash_to_feature_index(hashes)
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        count = max(len(hashes) - offsets[-1], 0)
        ngram_hashes = np.full(count, ngram_type, np.uint64)
        for offset in offsets:
            ngram_hashes *= ODD_MULTIPLIER
            ngram_hashes += hashes[offset : offset + count]
        yield offsets[-1] + 1, _hash_to_feature_index(
            ngram_hashes
        ) + _HALF_FEATURE_COUNT


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes * ODD_MULTIPLIER >> 65 - FEATURE_BITS).view(np.int64)
