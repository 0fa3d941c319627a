"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_simhash_groups(
    docs: Sequence[tuple], max_distance: int = 3
) -> list[tuple]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    component_ids = components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in docs]


def reference_remove_repeats(docs: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Remove word n-grams that also occur in a document with a lower ID.

    Return ``(doc_id, n_words, n_removed, remaining text)`` for each document.
    """
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(words) - ngram_size + 1):
            first_doc_by_ngram.setdefault(" ".join(words[i : i + ngram_size]), doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for i in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[" ".join(words[i : i + ngram_size])] < doc_id:
                removed_positions.update(range(i, i + ngram_size))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def compute_capped_targets(
    sizes: dict, weights: dict, budget_fraction: float = 1.0, max_copies: int = 3
) -> dict:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = budget_fraction * sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: (
                max_copies * size
                if source in capped
                else remaining_budget * weights[source] / (uncapped_weight or 1)
            )
            for source, size in sizes.items()
        }
        over_cap = {
            source
            for source, size in sizes.items()
            if targets[source] > max_copies * size
        }
        if not over_cap:
            return targets
        capped |= over_cap
