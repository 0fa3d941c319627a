"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from nudgescan.llm.embedding_dedup import cluster_embeddings
from nudgescan.llm.quantised_tiles import Tile
from nudgescan.llm.queries import embedding_dedup
from tests.helpers import collect_tuples
from tests.llm.by_hand import components
from tests.llm.corpora import create_df, read_table_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def reference_groups(rows):
    ids = np.array([vec_id for vec_id, _ in rows])
    adjacency = (
        pairwise_cosine_similarity(
            np.array([vector for _, vector in rows], np.float32).astype(float)
        )
        >= 0.95
    )
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = adjacency.sum(axis=1) - 1
    return sorted(
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, degrees, strict=True)
    )


def test_sample_table_matches_reference(spark, large_dir):
    expected = reference_groups(
        read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
    )
    assert sorted(collect_tuples(embedding_dedup(spark, large_dir))) == expected


@pytest.mark.parametrize(("dimensions", "noise"), [(5, 0.1), (64, 0.23)])
def test_counts_pairs_once_across_cells_tiles_and_shifts(
    spark, as_if_large, dimensions, noise
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))[
        np.append(np.zeros(300, int), rng.integers(0, 150, 500))
    ]
    vectors = (centroids + rng.normal(0, noise, centroids.shape)) * rng.uniform(
        0.1, 9, (800, 1)
    )
    vectors = np.vstack([vectors, vectors[rng.integers(295, 310, 100)]])
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), strict=True))
    result_df = cluster_embeddings(create_df(spark, rows, SCHEMA), tile_rows=20)
    assert sorted(collect_tuples(result_df)) == reference_groups(rows)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_error_bound_keeps_all_matches_and_prunes_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.standard_t(3, dimensions) + rng.normal(0, 0.4, (300, dimensions))
    vectors = np.vstack([vectors, rng.normal(size=(100, dimensions))])
    similarities = pairwise_cosine_similarity(vectors)
    tile = Tile.quantise(vectors)
    threshold = np.median(similarities[:300, :300])
    candidate_mask = np.zeros(similarities.shape, bool)
    candidate_mask[tile.candidates(tile, threshold)] = True
    assert tile.codes.dtype == np.int8
    assert candidate_mask[similarities >= threshold].all()
    assert not candidate_mask[similarities < threshold - 4.1 * tile.errors.max()].any()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1e-40, 1e-40]),
        (21, [3e38, 3e38]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (23, [-1.0, -1.0])]
    result_df = cluster_embeddings(
        with_conflicting_columns(create_df(spark, rows, SCHEMA))
    )
    assert Counter(collect_tuples(result_df)) == {
        (i, 0, i, True): 1 for i in [*range(12), 22, None]
    } | {
        (20, 1, 20, True): 1,
        (21, 1, 20, False): 1,
        (23, 1, 23, True): 2,
    }


def test_empty_table(spark):
    assert cluster_embeddings(create_df(spark, [], SCHEMA)).collect() == []
