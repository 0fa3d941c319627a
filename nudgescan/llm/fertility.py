"""Measuring how well public vocabularies fit a text.

Text like that on which a tokenizer was trained takes few tokens, needs few single bytes and uses
many different tokens. Junk stands out in at least one of these. Words are tokenized one by one, so
white space counts for nothing and a word that a batch repeats is tokenized once.
"""

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

from nudgescan.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_lengths,
    segment_sums,
)

MEASURES = ("chars_per_token", "byte_fallback_share", "token_entropy")

# Entropy grows with length, so it is averaged over stretches of about this many tokens.
_ENTROPY_TOKENS = 128
# How text is cut before the merges of a rank file apply.
_RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# A longer word is tokenized in parts, since the libraries' time grows faster than its length.
_MAX_PART_CHARACTERS = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The content of a SentencePiece ``.model`` file or of a ``.tiktoken`` rank file."""

    name: str
    content: bytes
    is_rank_file: bool

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a vocabulary, which is named after its file."""
        path = Path(path)
        return cls(path.stem, path.read_bytes(), path.suffix == ".tiktoken")

    def columns(self) -> list[str]:
        """The names of its measures."""
        return [f"{self.name}_{measure}" for measure in MEASURES]


class FertilityMeter:
    """A loaded vocabulary, for use inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._columns = vocabulary.columns()
        load = _load_tiktoken if vocabulary.is_rank_file else _load_sentencepiece
        self._tokenize, self._is_byte = load(vocabulary.content)

    def measure(
        self,
        distinct: list[str],
        numbers: np.ndarray,
        first: np.ndarray,
        word_chars: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """The measures of texts whose words are ``numbers`` into ``distinct``, cut at ``first``."""
        ids, sizes = self._encode(distinct)
        tokens = ids[concat_ranges(lengths_to_offsets(sizes)[numbers], sizes[numbers])]
        n_tokens = segment_sums(sizes[numbers], first)
        n_bytes = segment_sums(
            segment_sums(self._is_byte[ids], lengths_to_offsets(sizes))[numbers], first
        )
        divisor = np.maximum(n_tokens, 1)
        values = (
            word_chars / divisor,
            n_bytes / divisor,
            self._entropy(tokens, n_tokens),
        )
        return {
            name: np.ma.masked_where(n_tokens == 0, column)
            for name, column in zip(self._columns, values, strict=True)
        }

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and their number per word."""
        step = _MAX_PART_CHARACTERS
        part_counts = -(-np.fromiter(map(len, words), np.int64, len(words)) // step)
        if (part_counts > 1).any():
            words = [
                word[at : at + step]
                for word in words
                for at in range(0, len(word), step)
            ]
        encoded = self._tokenize(words)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())
        return ids, segment_sums(sizes, lengths_to_offsets(part_counts))

    def _entropy(self, tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """The entropy of each text's stretches as a share of the most they could have."""
        stretches = np.maximum(np.rint(n_tokens / _ENTROPY_TOKENS).astype(np.int64), 1)
        text = lengths_to_segment_ids(stretches)
        sizes = (n_tokens[text] + concat_ranges(0, stretches)) // stretches[text]
        stretch = lengths_to_segment_ids(sizes)
        begins = run_start_mask(np.sort(stretch * len(self._is_byte) + tokens))
        repeats = run_lengths(begins)
        lost = np.bincount(
            text[stretch[begins]], repeats * np.log2(repeats), len(n_tokens)
        )
        most = np.bincount(text, sizes * np.log2(np.maximum(sizes, 2)))
        return 1 - lost / np.maximum(most, 1)


def _load_sentencepiece(
    content: bytes,
) -> tuple[Callable[[list[str]], Sequence], np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_byte = np.array([model.is_byte(piece) for piece in range(len(model))])
    return lambda words: model.encode(words, num_threads=1), is_byte


def _load_tiktoken(
    content: bytes,
) -> tuple[Callable[[list[str]], Sequence], np.ndarray]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # A byte-level vocabulary falls back on tokens that are not whole characters.
    is_byte = np.zeros(model.n_vocab, bool)
    is_byte[list(ranks.values())] = [
        token.decode(errors="ignore").encode() != token for token in ranks
    ]
    return lambda words: [model.encode_ordinary(f" {word}") for word in words], is_byte
