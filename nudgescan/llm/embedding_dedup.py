"""Exact near-duplicate detection by embedding cosine similarity, without an all-pairs comparison.

Identical vectors are deduplicated, and each distinct vector is assigned to the Voronoi cell of its
nearest pivot. If two matching vectors are in different cells, one of them is within half the
distance threshold of the hyperplane between the two pivots, so a vector only probes cells whose
hyperplane is that close. Cells are split into tiles of bounded size, and ``quantised_tiles``
compares a tile's own vectors (the build side) with its probes. Each task emits match counts and one
edge per vector rather than the matching pairs.

The number of cells probed depends on the data: few if it is clustered, and a fraction that falls
slowly with the cell count if it is uniform over many dimensions. The result is exact either way.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescan.llm.arrays import lengths_to_offsets
from nudgescan.llm.batches import map_groups, map_partitions
from nudgescan.llm.components import UnionFind, connected_components
from nudgescan.llm.quantised_tiles import Tile, rescale_vectors
from nudgescan.operators.skew import compute_per_distinct_key
from nudgescan.storage.scratch import materialize_to_parquet

THRESHOLD = 0.95
TILE_ROWS = 4096

# Pivots are sent to every task, so cap the number of elements in the pivot matrix.
_MAX_PIVOT_VALUES = 2**22
_MAX_CELLS = 2**16
_EXTRA_PIVOTS = 64
_PROBE_TILES_PER_TASK = 8
_ROWS_PER_MATMUL = 256
_ROUTING_TOLERANCE = 1e-6


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row. ``n_links`` counts
    the other rows, including duplicates, with a cosine similarity of at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` in the component, and ``kept`` is true only for that
    ID. Other input columns are ignored.

    Vectors of different dimensions never match. Null, empty and zero vectors, and those with a null
    or non-finite element, match nothing. Rows with a null ``vec_id`` also match nothing; they are
    kept and have no component. ``tile_rows`` controls task size and does not affect the result.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be at least -1 and below 1")
    vec_id = F.col("vec_id").cast("bigint")
    is_valid = vec_id.isNotNull() & _is_finite_nonzero(F.col("embedding"))
    vectors_df = embeddings.select(
        vec_id, F.when(is_valid, F.col("embedding")).alias("vector")
    )
    distinct_df = materialize_to_parquet(
        vectors_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("rows"))
    )

    tile_results_df = map_groups(
        _replicate_to_tasks(
            _assign_cells(distinct_df, threshold, tile_rows), tile_rows
        ),
        ["length", "cell", "tile", "shift"],
        partial(_compare_tiles, threshold),
        "node bigint, parent bigint, n_links bigint",
    )
    edges_df = materialize_to_parquet(tile_results_df)
    counts_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(edges_df.filter("parent < node"))
    # Join the results back on a 128-bit hash to avoid shuffling the vectors again.
    hashes = F.struct(*(F.xxhash64(F.lit(seed), "vector") for seed in (0, 1)))
    digest = F.when(F.col("vector").isNotNull(), hashes).alias("digest")
    results_df = distinct_df.select(digest, "node", "rows")
    results_df = results_df.join(counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    members_df = vectors_df.select("vec_id", digest)

    component_id = F.coalesce("parent", "node", "vec_id")
    return compute_per_distinct_key(
        members_df, "digest", lambda keys: keys.join(results_df, "digest")
    ).select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("rows", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # NaN compares greater than infinity in Spark.
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _assign_cells(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Add each vector's assigned cell (``home``) and the other cells it probes (``visits``)."""
    n_vectors, max_dim = distinct_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = max_dim or 1
    n_cells = max(min(n_vectors // tile_rows, _MAX_CELLS, _MAX_PIVOT_VALUES // dim), 1)
    sample_key = F.pmod(F.xxhash64("node"), F.lit(max(n_vectors, 1)))
    candidates_df = distinct_df.filter(sample_key < 2 * n_cells + _EXTRA_PIVOTS)
    sample = (
        candidates_df.orderBy(sample_key, "node")
        .select("vector")
        .limit(n_cells)
        .toArrow()
    )
    pivots = _pad_and_normalize(sample["vector"].combine_chunks(), dim)
    schema = f"{distinct_df.schema.toDDL()}, home int, visits array<int>"
    return materialize_to_parquet(
        map_partitions(distinct_df, partial(_route, pivots, threshold), schema)
    )


def _route(
    pivots: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    half_distance = math.sqrt(2 - 2 * threshold) / 2
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            chunk = batch[start : start + _ROWS_PER_MATMUL]
            scores = _pad_and_normalize(chunk["vector"], pivots.shape[1]) @ pivots.T
            home_cells = scores.argmax(axis=1)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0)
            )
            # Score gap divided by pivot distance is the distance to the bisecting hyperplane.
            score_gaps = scores.max(axis=1, keepdims=True) - scores
            probe_mask = (
                score_gaps <= half_distance * pivot_distances + _ROUTING_TOLERANCE
            )
            probe_mask[np.arange(len(chunk)), home_cells] = False
            probe_cells = pa.LargeListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), probe_mask.nonzero()[1]
            )
            yield dict(zip(chunk.column_names, chunk.columns)) | {
                "home": home_cells,
                "visits": probe_cells,
            }


def _pad_and_normalize(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad vectors to ``dim`` dimensions and L2-normalize them."""
    matrix = np.zeros((len(vectors), dim))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix = rescale_vectors(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _replicate_to_tasks(routed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate vectors into groups of one build-side tile and one probe-side shard (``shift``).

    A build-side vector also probes the higher-numbered tiles of its own cell.
    """
    exploded_df = routed_df.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_home_cell = F.col("cell") == F.col("home")
    # Cells average one tile in size; only much larger ones are worth splitting.
    sizes_df = exploded_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_home_cell) / (2 * tile_rows)).alias("tiles"),
        F.ceil(F.count("*") / (_PROBE_TILES_PER_TASK * tile_rows)).alias("shifts"),
    )
    exploded_df = exploded_df.join(F.broadcast(sizes_df.filter("tiles > 0")), "cell")
    tile_id = F.pmod(F.xxhash64("node", F.lit("tile")), "tiles")
    shard_id = F.pmod(F.xxhash64("node", F.lit("shift")), "shifts")

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    build_df = exploded_df.filter(is_home_cell).withColumns(
        {"tile": tile_id, "resident": F.lit(True)}
    )
    probe_df = exploded_df.withColumns({"shift": shard_id, "resident": F.lit(False)})
    probe_df = probe_df.withColumn("tile", explode_range("tiles"))
    probe_df = probe_df.filter(~is_home_cell | (tile_id < F.col("tile")))
    replicated_df = build_df.withColumn("shift", explode_range("shifts")).unionByName(
        probe_df.drop("visits"), allowMissingColumns=True
    )
    return replicated_df.withColumn("length", F.size("vector")).drop("tiles", "shifts")


def _compare_tiles(threshold: float, group: pa.Table) -> Iterator[dict]:
    """Yield each matched vector's matching row count and smallest connected node in the group."""
    group = group.sort_by([("resident", "descending")])
    n_build = pc.sum(group["resident"]).as_py()
    if not n_build:
        return
    nodes, weights, home_cells = (
        group[name].to_numpy() for name in ("node", "rows", "home")
    )
    vectors = pc.list_flatten(group["vector"]).to_numpy().reshape(len(group), -1)
    probe_cells = group["visits"].combine_chunks()
    route_keys = (
        pc.list_parent_indices(probe_cells).to_numpy() * _MAX_CELLS
        + probe_cells.flatten().to_numpy()
    )
    route_keys = np.append(route_keys, np.iinfo(np.int64).max)
    cell = group["cell"][0].as_py()
    shard_id = group["shift"][0].as_py()

    build_tile = Tile.quantise(vectors[:n_build])
    union_find = UnionFind(len(group))
    n_links = np.zeros(len(group), np.int64)
    # Compare build-side vectors with each other in the first shard only.
    for start in range(n_build if shard_id else 0, len(group), _ROWS_PER_MATMUL):
        probe_tile = Tile.quantise(vectors[start : start + _ROWS_PER_MATMUL])
        local_idx, build_idx = probe_tile.candidates(build_tile, threshold)
        probe_idx = start + local_idx
        # Vectors that probe each other's cells are paired twice; count the pair only in the
        # higher-numbered cell.
        reverse_keys = build_idx * _MAX_CELLS + home_cells[probe_idx]
        counted_elsewhere = (home_cells[probe_idx] > cell) & (
            route_keys[np.searchsorted(route_keys, reverse_keys)] == reverse_keys
        )
        pair_mask = (probe_idx > build_idx) & ~counted_elsewhere
        local_idx = local_idx[pair_mask]
        build_idx = build_idx[pair_mask]
        is_match = probe_tile.cosines(build_tile, local_idx, build_idx) >= threshold
        probe_idx = start + local_idx[is_match]
        build_idx = build_idx[is_match]
        np.add.at(n_links, probe_idx, weights[build_idx])
        np.add.at(n_links, build_idx, weights[probe_idx])
        union_find.link(probe_idx, build_idx)
    is_match = n_links > 0
    yield {
        "node": nodes[is_match],
        "parent": union_find.smallest(nodes)[is_match],
        "n_links": n_links[is_match],
    }
