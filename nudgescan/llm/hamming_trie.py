"""Hamming-distance self-join over the binary tries within a single task."""

from collections.abc import Iterator

import numpy as np

# Maximum node pairs per step of the depth-first traversal, to bound memory use.
_PAIRS_PER_STEP = 2**16


class Tries:
    """Path-compressed binary tries over 64-bit keys, stored in shared arrays.

    ``keys`` concatenates the distinct, sorted keys of each trie, and ``is_trie_start`` flags the
    first key of each. Node ``i`` is the leaf for key ``i``; node ``len(keys) + i`` is the internal
    node where keys ``i`` and ``i + 1`` diverge.
    """

    def __init__(self, keys: np.ndarray, is_trie_start: np.ndarray) -> None:
        n_keys = len(keys)
        splits = np.flatnonzero(~is_trie_start[1:])
        self._forks = n_keys + splits
        # A representative key for each subtree, and a mask of the bits on which all its keys agree.
        self._key = np.concatenate([keys, keys])
        self._settled = np.full(2 * n_keys, ~np.uint64(0))
        # The number of bits remaining after a node's common prefix; 0 at a leaf.
        self._height = np.zeros(2 * n_keys, np.uint8)
        self._height[self._forks] = heights = _bit_lengths(
            keys[splits] ^ keys[splits + 1]
        )
        self._children = np.zeros((2, 2 * n_keys), np.int64)

        # Build internal nodes bottom-up. The first and last key of each subtree point to its root
        # and to each other.
        roots = np.arange(n_keys)
        other_end = np.arange(n_keys)
        for height in np.unique(heights):
            split = splits[heights == height]
            parent = n_keys + split
            left = roots[split]
            right = roots[split + 1]
            self._children[:, parent] = left, right
            equal_bits = ~(self._key[left] ^ self._key[right])
            self._settled[parent] = (
                self._settled[left] & self._settled[right] & equal_bits
            )
            low, high = other_end[split], other_end[split + 1]
            roots[low] = roots[high] = parent
            other_end[low], other_end[high] = high, low

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of keys in the same trie that differ in at most ``max_distance`` bits.

        Each pair is yielded once. The two subtrees of every internal node are traversed together.
        Each step fixes more bits, and a node pair is pruned, along with its descendants, once too
        many fixed bits differ.
        """
        stack = [tuple(self._children[:, self._forks])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_STEP:
                stack.append((left[_PAIRS_PER_STEP:], right[_PAIRS_PER_STEP:]))
                left = left[:_PAIRS_PER_STEP]
                right = right[:_PAIRS_PER_STEP]
            diff_bits = (
                (self._key[left] ^ self._key[right])
                & self._settled[left]
                & self._settled[right]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]

            swap = self._height[left] < self._height[right]
            higher = np.where(swap, right, left)
            lower = np.where(swap, left, right)
            is_leaf_pair = self._height[higher] == 0
            yield higher[is_leaf_pair], lower[is_leaf_pair]
            if not is_leaf_pair.all():
                children = self._children[:, higher[~is_leaf_pair]].ravel()
                stack.append((children, np.tile(lower[~is_leaf_pair], 2)))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return np.bitwise_count(values)
