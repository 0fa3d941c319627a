"""Export fitted binary classifiers as plain tables that reports use for scoring and explanation."""

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from nudgescan.functions.expressions import create_constant_df
from nudgescan.models.tabular import MAX_NODES
from nudgescan.models.vocabulary import Vocabulary
from nudgescan.operators.features import SCALAR_FEATURES
from nudgescan.sources.tables import DETECTOR_FEATURES, DETECTOR_NODES, collect_bounded
from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import temporary_folder


def build_feature_table(
    spark: SparkSession, vocabulary: Vocabulary, model: LogisticRegressionModel
) -> DataFrame:
    """Build a ``detector_features`` table from a vocabulary and its fitted linear model."""
    features = [
        *(
            (term, "term", idf)
            for term, idf in zip(vocabulary.terms, vocabulary.idf, strict=True)
        ),
        *((name, "scalar", 1.0) for name in SCALAR_FEATURES),
        ("(intercept)", "intercept", 1.0),
    ]
    weights = [*model.coefficients.toArray(), model.intercept]
    rows = [
        {
            "feature": name,
            "feature_no": index,
            "kind": kind,
            "idf": idf,
            "weight": weights[index],
        }
        for index, (name, kind, idf) in enumerate(features)
    ]
    return create_constant_df(spark, rows, DETECTOR_FEATURES.schema)


def node_table(
    spark: SparkSession, vocabulary: Vocabulary, forest: RandomForestClassificationModel
) -> DataFrame:
    """Build a ``detector_nodes`` table from a random forest."""
    # PySpark exposes tree nodes only through the saved model.
    with temporary_folder(spark, "forest") as folder:
        forest.write().session(spark).save(folder)
        nodes_df = spark.read.parquet(join_path(folder, "data")).select(
            "treeID", "nodeData.*"
        )
        saved_nodes = collect_bounded(nodes_df, MAX_NODES, "the forest")
    nodes = {(node.treeID, node.id): node for node in saved_nodes}
    feature_names, rows = vocabulary.feature_names, []
    stack = [
        (node, 1) for _, node in sorted(nodes.items(), reverse=True) if node.id == 0
    ]
    while stack:
        node, node_no = stack.pop()
        is_leaf = node.leftChild < 0
        rows.append(
            {
                "node_id": len(rows),
                "tree_no": node.treeID,
                "node_no": node_no,
                "is_leaf": is_leaf,
                "feature": "" if is_leaf else feature_names[node.split.featureIndex],
                "threshold": (
                    0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0]
                ),
                "flagged_share": sum(node.impurityStats[1:])
                / (sum(node.impurityStats) or 1),
            }
        )
        if not is_leaf:
            stack.append((nodes[node.treeID, node.rightChild], 2 * node_no + 1))
            stack.append((nodes[node.treeID, node.leftChild], 2 * node_no))
    return create_constant_df(spark, rows, DETECTOR_NODES.schema)
