"""Model interpretation: feature importances and regression coefficients."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.keywords import BUILT_IN_LISTS
from nudgescan.operators.features import KEYWORD_SCORES, add_text_features
from nudgescan.sources.tables import collect_bounded

_TESTED_FEATURE = re.compile(r"If \(feature (\d+) ")
_SCORE_COMBINATIONS = math.prod(
    len(keywords) + 1 for keywords in BUILT_IN_LISTS.values()
)
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-10


def forest_importances(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_names: list[str],
) -> DataFrame:
    """Return each feature's split count and normalized impurity-based importance."""
    split_counts = Counter(map(int, _TESTED_FEATURE.findall(forest.toDebugString)))
    feature_indices = range(len(feature_names))
    columns = {
        "feature": feature_names,
        "feature_no": pa.array(feature_indices, pa.int32()),
        "splits": pa.array(
            [split_counts[index] for index in feature_indices], pa.int32()
        ),
        "importance": forest.featureImportances.toArray(),
    }
    return spark.createDataFrame(pa.table(columns))


def keyword_coefficients(corpus: DataFrame) -> DataFrame:
    """Estimate the maximum-likelihood intercept and log-odds coefficient of each keyword score.

    The scores are small integers, so one pass aggregates a corpus of any size into counts for at
    most a few thousand combinations. These counts are sufficient statistics for the likelihood.
    """
    counts_df = (
        add_text_features(corpus)
        .groupBy(*KEYWORD_SCORES)
        .agg(F.count_if(F.col("label_index") > 0), F.count("*"))
    )
    rows = sorted(
        collect_bounded(counts_df, _SCORE_COMBINATIONS, "the table of scores")
    )
    *scores, positives, totals = (
        np.array(rows, float).reshape(-1, len(counts_df.columns)).T
    )
    design_matrix = np.column_stack([np.ones(len(rows)), *scores])
    columns = {
        "feature": ["intercept", *KEYWORD_SCORES],
        "coefficient": _maximize_likelihood(design_matrix, positives, totals),
    }
    return corpus.sparkSession.createDataFrame(pa.table(columns))


def _maximize_likelihood(
    design_matrix: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with Newton's method, halving any step that increases the loss.

    Spark's generalized linear model takes full steps, and diverges when a few long,
    non-manipulative texts contain most of the keywords.
    """

    def loss(coefficients: np.ndarray) -> float:
        margins = design_matrix @ coefficients
        return totals @ np.logaddexp(0, margins) - positives @ margins

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (positives - totals * probabilities)
        hessian = (
            design_matrix.T
            * (totals * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        max_loss = loss(weights) + _TOLERANCE * totals.sum()
        while loss(weights + step) > max_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
