"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from nudgescan.llm.components import connected_components
from nudgescan.llm.hamming_trie import Tries
from nudgescan.llm.queries import simhash_groups
from nudgescan.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import collect_tuples
from tests.llm.by_hand import components, simhash, reference_simhash_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)


def collect_unsigned_groups(groups_df):
    return Counter(
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_tuples(groups_df)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_join_finds_each_pair_within_max_distance_once(max_distance):
    rng, keys, is_trie_start = random.Random(max_distance), [], []
    for size in (1, 2, 700, 40):
        base_key = rng.getrandbits(64)
        bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(size)]
        trie_keys = sorted(
            {base_key ^ sum(1 << bit for bit in bits) for bits in bit_flips}
        )
        keys += trie_keys
        is_trie_start += [True] + [False] * (len(trie_keys) - 1)
    trie_ids = np.cumsum(is_trie_start)
    expected = [
        (i, j)
        for i, j in combinations(range(len(keys)), 2)
        if trie_ids[i] == trie_ids[j]
        and (keys[i] ^ keys[j]).bit_count() <= max_distance
    ]
    pair_batches = Tries(
        np.array(keys, np.uint64), np.array(is_trie_start)
    ).close_pairs(max_distance)
    assert (
        sorted(tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node + 1, node) for node in range(100)] + [
        (999, node) for node in range(200, 300)
    ]
    edges += [
        sorted(rng.sample(range(1000, 1400), 2), reverse=True) for _ in range(300)
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, edges, "node bigint, parent bigint")
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_reference_on_sample_corpus(spark, sample_dir):
    expected = reference_simhash_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = collect_tuples(simhash_groups(spark, sample_dir))
    assert sorted(actual) == sorted(
        (i, f"{fingerprint:016x}", group) for i, fingerprint, group in expected
    )


def test_splitting_oversized_subtries_preserves_groups(spark, as_if_large):
    rng = random.Random(2)
    words = random_words(rng, 120)
    docs = []
    for doc_id in range(400):
        position = rng.randrange(120)
        docs.append(
            (
                doc_id,
                " ".join([*words[:position], f"edit{doc_id}", *words[position + 1 :]]),
            )
        )
    expected = reference_simhash_groups(docs)
    assert 1 < len({group for *_, group in expected}) < 300
    groups_df = near_duplicate_groups(
        create_documents_df(spark, docs), max_subtrie_size=60
    )
    assert collect_unsigned_groups(groups_df) == Counter(expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(3), 70_000))
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "padded and BROKEN", "éTÉ", "été", long_text]),
        (3, "one"),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, [*docs, (None, "one")]))
    )
    assert collect_unsigned_groups(groups_df) == Counter(
        [*reference_simhash_groups(docs), (None, simhash("one"), None)]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    docs = [
        (2, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (3, "other"),
        (None, "other"),
        (4, None),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*docs, (None, "other"), (5, "")])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row[0] for row in collect_tuples(deduplicated_df)) == {
        1: 1,
        3: 1,
        4: 1,
        None: 2,
    }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
