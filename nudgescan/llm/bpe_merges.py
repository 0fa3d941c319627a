"""Apply byte-level BPE merges with an end-of-word suffix and compute their required lookahead."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from nudgescan.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
)

NO_TOKEN = -1

# Sentinel pair ranks, all greater than any real merge rank.
_STALE, _NO_RULE, _WORD_END = range(2**31 - 3, 2**31)


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in token names.

    Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
    """
    extra = map(chr, range(256, 512))
    return [
        x if x != " " and x.isprintable() else next(extra) for x in map(chr, range(256))
    ]


def required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return how many bytes must follow a token before later input can no longer change it.

    Later input can merge with the last token of a prefix. That can change how the preceding token
    merges, and the effect cascades leftward, but only through rules of increasing rank where each
    right side starts with the previous rule's left side. Each such rule extends the cascade by the
    length of its left side, so the longest chain is an upper bound (based on Berglund and van der
    Merwe, 2023).
    """
    lookahead_by_left: dict[str, int] = {}
    used_tokens = set()
    for left, right in merges:
        used_tokens.update((left, right))
        if left + right in used_tokens:
            raise ValueError(f"the merge list uses {left + right!r} before it makes it")
        chain_len = max(
            lookahead_by_left.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookahead_by_left[left] = max(
            lookahead_by_left.get(left, 0), chain_len + len(left)
        )
    return max(lookahead_by_left.values(), default=0)


class MergeList:
    """BPE merge rules for a vocabulary that marks end-of-word tokens with ``suffix``."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], suffix: str
    ) -> None:
        self.lookahead = required_lookahead(merges)
        self._id_count = max(ids.values()) + 1
        # Byte length of each token. The extra last entry gives NO_TOKEN (-1) a length of 0.
        self.token_bytes = np.zeros(self._id_count + 1, np.int32)
        self.token_bytes[list(ids.values())] = [
            len(name.removesuffix(suffix)) for name in ids
        ]
        self._inner_bytes = np.array(
            [ids[char] for char in bytes_to_unicode()], np.int32
        )
        self._last_bytes = np.array(
            [ids[char + suffix] for char in bytes_to_unicode()], np.int32
        )
        self._pairs = pd.Index(
            [ids[left] * self._id_count + ids[right] for left, right in merges]
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)

    def apply(
        self, data: np.ndarray, lengths: np.ndarray, ends_word: np.ndarray
    ) -> np.ndarray:
        """Tokenize a batch of concatenated, non-empty byte strings.

        Returns each token id at the position of its first byte, and ``NO_TOKEN`` elsewhere. Each
        iteration applies every string's lowest-ranked merge from left to right. A string is
        finished once no merge applies.
        """
        last_idx = lengths_to_offsets(lengths)[1:] - 1
        tokens = self._inner_bytes[data]
        tokens[last_idx[ends_word]] = self._last_bytes[data[last_idx[ends_word]]]
        # Track each active token's position and the rank of its pair with the next token.
        positions = np.arange(len(data), dtype=np.int32)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        ranks[last_idx] = _WORD_END
        while len(positions):
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            target_ranks = np.repeat(np.minimum(min_ranks, _STALE), lengths)
            idx = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            tokens[positions[idx]], tokens[positions[idx + 1]] = (
                self._merged[ranks[idx]],
                NO_TOKEN,
            )
            ranks[idx] = np.where(ranks[idx + 1] == _WORD_END, _WORD_END, _STALE)
            ranks[idx - 1] = np.where(ranks[idx - 1] == _WORD_END, _WORD_END, _STALE)

            target_ranks[idx + 1] = _STALE
            active = np.flatnonzero(target_ranks != _STALE)
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks == _STALE)
            ranks[stale] = self._ranks(
                tokens[positions[stale]], tokens[positions[stale + 1]]
            )
            lengths = np.diff(np.flatnonzero(ranks == _WORD_END), prepend=-1)
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._id_count + right)
        return np.where(ranks < 0, _NO_RULE, ranks).astype(np.int32)


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, as in "aaaa"."""
    is_start = run_start_mask(pairs - np.arange(len(pairs)))
    return (
        pairs
        if is_start.all()
        else pairs[concat_ranges(0, run_lengths(is_start)) % 2 == 0]
    )
