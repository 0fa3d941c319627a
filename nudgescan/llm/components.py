"""Connected components, computed per task first to shuffle fewer edges, then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.operators.skew import compute_per_distinct_key
from nudgescan.storage.scratch import materialize_to_parquet


class UnionFind:
    """Vectorized union-find over the rows of a single task."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each row in ``left`` with the corresponding row in ``right``."""
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the minimum node id in each row's component, given one node id per row."""
        min_ids = node_ids.copy()
        np.minimum.at(min_ids, self._roots, node_ids)
        return min_ids[self._roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    ``edges`` has columns ``(node, parent)`` with ``parent < node``. The result has the same columns
    and no row for a component's minimum node. Uses the alternating large-star/small-star algorithm
    of Kiveris et al. (2014): the edge count never grows, and a chain converges in a logarithmic
    number of iterations. Each iteration is materialized in the shared scratch directory.
    """
    edges = materialize_to_parquet(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star_step(_large_star_step(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n")
    )
    return degrees.filter("has_parent = 1 AND n > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = compute_per_distinct_key(
        edges, "parent", lambda parents: parents.join(grandparents, "parent")
    )
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))
