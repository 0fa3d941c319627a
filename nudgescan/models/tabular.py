"""Detectors stored as plain tables and evaluated as Spark expressions.

Models are embedded in the query plan as constant arrays, so scoring needs no joins, shuffles or
Python UDFs, and identical texts get bit-identical scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.expressions import (
    bind,
    constant_array,
    with_column_no_pushdown,
)
from nudgescan.functions.vectors import sparse_dot
from nudgescan.models.detector import LOGISTIC_REGRESSION, RANDOM_FOREST
from nudgescan.models.vocabulary import build_count_vectorizer
from nudgescan.operators.features import SCALAR_FEATURES, add_text_features
from nudgescan.sources.tables import DETECTOR_FEATURES, DETECTOR_NODES, collect_bounded
from nudgescan.storage.results import resolve_version_path

# Every task receives the entire model, so larger tables are rejected by default.
MAX_FEATURES = 200_000
MAX_NODES = 200_000

_FEATURE_TYPE = f"struct<{DETECTOR_FEATURES.schema}>"
_NODE_TYPE = "struct<place: int, idf: double, threshold: double, low: int, high: int, share: double>"


@dataclass(frozen=True)
class FeatureTable:
    """The rows of a ``detector_features`` table, grouped by ``kind``.

    A feature's ``place`` is its index in the combined list of terms followed by scalars.
    """

    terms: Sequence[Row]
    scalars: Sequence[Row]
    intercept: float

    @classmethod
    def from_frame(
        cls, features_df: DataFrame, max_features: int = MAX_FEATURES
    ) -> "FeatureTable":
        """Collect the table to the driver, failing if it exceeds ``max_features`` rows."""
        rows = collect_bounded(features_df, max_features, "the feature table")
        rows.sort(key=lambda row: row.feature_no)
        scalars = [row for row in rows if row.kind == "scalar"]
        if unknown := {row.feature for row in scalars}.difference(SCALAR_FEATURES):
            raise ValueError(f"unknown scalar features: {sorted(unknown)}")
        return cls(
            terms=[row for row in rows if row.kind == "term"],
            scalars=scalars,
            intercept=sum((row.weight for row in rows if row.kind == "intercept"), 0.0),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_features: int = MAX_FEATURES
    ) -> "FeatureTable":
        """Load the ``detector_features`` table from a folder or its current version."""
        features_df = DETECTOR_FEATURES.load(spark, resolve_version_path(spark, folder))
        return cls.from_frame(features_df, max_features)

    @property
    def by_place(self) -> list[Row]:
        """The features in index order: terms, then scalars."""
        return [*self.terms, *self.scalars]

    def featurize(self, df: DataFrame) -> DataFrame:
        """Add the text features and ``word_counts`` required by the linear model."""
        return self.count_terms(add_text_features(df), "word_counts")

    def count_terms(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a term count vector to a DataFrame that already has the text features."""
        return build_count_vectorizer(
            [row.feature for row in self.terms], output_col
        ).transform(df)

    def with_unknown_words(self, df: DataFrame) -> DataFrame:
        """Add the text features and ``unknown_words``, the out-of-vocabulary tokens in order."""
        return StopWordsRemover(
            inputCol="words_array",
            outputCol="unknown_words",
            stopWords=[row.feature for row in self.terms],
            caseSensitive=True,
        ).transform(add_text_features(df))

    def scalar_values(self) -> Column:
        """Return an array of a featurized row's scalar features, in the order of ``scalars``."""
        return F.expr(
            f"array({', '.join(f'double({row.feature})' for row in self.scalars)})"
        )


@dataclass(frozen=True)
class LinearDetector:
    """A logistic regression detector that uses a feature table's weights as coefficients."""

    features: FeatureTable
    name = LOGISTIC_REGRESSION
    cutoff = 0.0

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, max_features: int = MAX_FEATURES
    ) -> "LinearDetector":
        """Load the model from a folder's ``detector_features`` table."""
        return cls(FeatureTable.load(spark, folder, max_features))

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the features, ``margin``, ``probability`` and ``prediction`` for ``text``."""
        scored_df = with_column_no_pushdown(
            self.features.featurize(df), "margin", self.score()
        )
        return scored_df.withColumns(
            {
                "probability": F.expr("1 / (1 + exp(-margin))"),
                "prediction": F.col("margin") > self.cutoff,
            }
        )

    def score(self) -> Column:
        """Return the margin of a featurized row: the log-odds that its text is manipulative."""
        features = self.features
        term_weights = constant_array(
            [row.idf * row.weight for row in features.terms], "double"
        )
        scalars = (
            f"double({row.feature}) * double('{row.weight}')"
            for row in features.scalars
        )
        intercept_and_scalars = F.expr(
            " + ".join([f"double('{features.intercept}')", *scalars])
        )
        return sparse_dot(F.col("word_counts"), term_weights) + intercept_and_scalars

    def top_contributions(self, top_k: int) -> Column:
        """Return the ``top_k`` positive contributions to a featurized row's margin, largest first.

        Each is a struct with ``feature``, ``feature_value`` and ``contribution``. Ties are broken
        by ascending ``feature_no``.
        """
        terms = constant_array(
            [row.asDict() for row in self.features.terms], _FEATURE_TYPE
        )
        scalars = constant_array(
            [row.asDict() for row in self.features.scalars], _FEATURE_TYPE
        )

        def build_contribution(feature: Column, value: Column) -> Column:
            contribution = value * feature["weight"]
            return F.struct(
                (-contribution).alias("rank"),
                feature["feature_no"].alias("feature_no"),
                feature["feature"].alias("feature"),
                value.alias("feature_value"),
                contribution.alias("contribution"),
            )

        counts = F.unwrap_udt("word_counts")
        contributions = F.concat(
            F.zip_with(
                counts["indices"],
                counts["values"],
                lambda index, count: build_contribution(
                    terms[index], count * terms[index]["idf"]
                ),
            ),
            F.zip_with(scalars, self.features.scalar_values(), build_contribution),
        )
        return F.slice(
            F.sort_array(F.filter(contributions, lambda x: x["contribution"] > 0)),
            1,
            top_k,
        )


@dataclass(frozen=True)
class ForestDetector:
    """A random forest detector backed by a ``detector_nodes`` table."""

    features: FeatureTable
    nodes: Sequence[Row]
    name = RANDOM_FOREST
    cutoff = 0.5

    @classmethod
    def from_frame(
        cls, features: FeatureTable, nodes_df: DataFrame, max_nodes: int = MAX_NODES
    ) -> "ForestDetector":
        """Collect the nodes to the driver, failing if there are none or more than ``max_nodes``."""
        rows = collect_bounded(nodes_df, max_nodes, "the node table")
        if not rows:
            raise ValueError("the forest has no tree")
        return cls(features, sorted(rows, key=lambda row: (row.tree_no, row.node_no)))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        max_features: int = MAX_FEATURES,
        max_nodes: int = MAX_NODES,
    ) -> "ForestDetector":
        """Load the model from a folder's ``detector_features`` and ``detector_nodes`` tables."""
        folder = resolve_version_path(spark, folder)
        features = FeatureTable.load(spark, folder, max_features)
        return cls.from_frame(features, DETECTOR_NODES.load(spark, folder), max_nodes)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the features, ``probability`` and ``prediction`` for ``text``."""
        featurized_df = self.with_tested_counts(add_text_features(df))
        scored_df = with_column_no_pushdown(featurized_df, "probability", self.score())
        return scored_df.withColumn("prediction", F.col("probability") > self.cutoff)

    def with_tested_counts(self, df: DataFrame) -> DataFrame:
        """Add ``tested_counts`` to a DataFrame that already has the text features.

        Only terms used in a split are counted, so per-row cost is independent of vocabulary size.
        """
        return self._tested.count_terms(df, "tested_counts")

    def score(self) -> Column:
        """Return the mean ``flagged_share`` of the leaves reached by a row with ``tested_counts``.

        The trees are stored as data and traversed by one small expression, so the generated code
        does not grow with the forest.
        """
        nodes = constant_array(self._linked_nodes(), _NODE_TYPE)
        roots = [i for i, node in enumerate(self.nodes) if node.node_no == 1]
        depth = max(node.node_no for node in self.nodes).bit_length() - 1
        scalar_offset = len(self._tested.terms)

        def sum_leaf_probabilities(row: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                index = node["place"]
                value = F.when(
                    index < scalar_offset, row["counts"][index] * node["idf"]
                ).otherwise(F.get(row["scalars"], index - scalar_offset))
                return nodes[
                    F.when(value <= node["threshold"], node["low"]).otherwise(
                        node["high"]
                    )
                ]

            levels = constant_array(range(depth), "int")
            return F.aggregate(
                constant_array(roots, "int"),
                F.lit(0.0),
                lambda acc, root: acc
                + F.aggregate(levels, nodes[root], select_child)["share"],
            )

        feature_values = F.struct(
            vector_to_array(F.col("tested_counts")).alias("counts"),
            self.features.scalar_values().alias("scalars"),
        )
        return bind(feature_values, sum_leaf_probabilities) / len(roots)

    @cached_property
    def _tested(self) -> FeatureTable:
        names = {node.feature for node in self.nodes}
        return replace(
            self.features, terms=[x for x in self.features.terms if x.feature in names]
        )

    def _linked_nodes(self) -> list[dict]:
        """Return the nodes with the array indices of their children; a leaf points to itself."""
        node_indices = {
            (node.tree_no, node.node_no): i for i, node in enumerate(self.nodes)
        }
        feature_indices = {
            row.feature: i for i, row in enumerate(self._tested.by_place)
        }
        idf = {row.feature: row.idf for row in self._tested.terms}

        def get_child_index(node: Row, branch: int) -> int:
            node_no = node.node_no if node.is_leaf else 2 * node.node_no + branch
            return node_indices[node.tree_no, node_no]

        return [
            {
                "place": 0 if node.is_leaf else feature_indices[node.feature],
                "idf": idf.get(node.feature, 1.0),
                "threshold": node.threshold,
                "low": get_child_index(node, 0),
                "high": get_child_index(node, 1),
                "share": node.flagged_share,
            }
            for node in self.nodes
        ]


@dataclass(frozen=True)
class DetectorPair:
    """A linear detector and a random forest detector that share one feature table."""

    linear: LinearDetector
    forest: ForestDetector

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **limits: int) -> "DetectorPair":
        """Load both models from a folder, passing ``limits`` to :meth:`ForestDetector.load`."""
        forest = ForestDetector.load(spark, folder, **limits)
        return cls(LinearDetector(forest.features), forest)

    def named(self, name: str) -> LinearDetector | ForestDetector:
        """Return the detector with the given name."""
        return {self.linear.name: self.linear, self.forest.name: self.forest}[name]

    def with_flags(self, df: DataFrame) -> DataFrame:
        """Add the features and both predictions, ``linear_flags`` and ``forest_flags``."""
        flags = F.struct(
            (self.linear.score() > self.linear.cutoff).alias("linear_flags"),
            (self.forest.score() > self.forest.cutoff).alias("forest_flags"),
        )
        return self._featurize(df).select("*", F.inline(F.array(flags)))

    def scored(self, df: DataFrame) -> DataFrame:
        """Return each input row once per ``model``, with its ``score`` and ``predicted`` class."""
        scores = [
            F.struct(
                F.lit(model.name).alias("model"),
                model.score().alias("score"),
                F.lit(model.cutoff).alias("cutoff"),
            )
            for model in (self.linear, self.forest)
        ]
        return (
            self._featurize(df)
            .select(*df.columns, F.inline(F.array(*scores)))
            .withColumn("predicted", F.expr("int(score > cutoff)"))
            .drop("cutoff")
        )

    def _featurize(self, df: DataFrame) -> DataFrame:
        return self.forest.with_tested_counts(self.linear.features.featurize(df))
