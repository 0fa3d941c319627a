"""Toxicity scoring using logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Per-coordinate learning rates let the model learn a rare insult from a few examples, while L1
regularization keeps nearly all other weights at exactly zero, so the model stays small. Training is
inherently sequential: a bounded sample streams through one task. Scoring is a narrow transformation.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.llm.batches import map_partitions, unique_column_name, with_udf_columns
from nudgescan.llm.word_grams import FEATURE_COUNT, hashed_features
from nudgescan.storage.scratch import materialize_to_parquet, temporary_folder

THRESHOLD = 0.5

_WEIGHT_SCHEMA = "feature int, weight double"
_INTERCEPT_INDEX = FEATURE_COUNT
# Initial log-odds, so that a model trained on too few examples predicts non-toxic for every text.
_PRIOR_MARGIN = -2.0
_TEXTS_PER_STEP = 256


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate, regularization and training data limits."""

    # The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 16.0
    l2: float = 0.1
    # Maximum number of labelled documents sampled from each class.
    max_examples_per_class: int = 8000
    # Train until min_steps examples have been seen, for at most max_passes epochs.
    min_steps: int = 20_000
    max_passes: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of nonzero weights: at most one per hashed feature, plus the intercept."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, weights: DataFrame) -> "ToxicityModel":
        """Load a model from a DataFrame with ``feature`` and ``weight`` columns."""
        table = weights.select("feature", "weight").toArrow()
        return cls(*(column.to_numpy() for column in table.columns))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that can be saved."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )


class FtrlLearner:
    """Online logistic regression with weights derived from two accumulators per coordinate."""

    def __init__(self, size: int, settings: FtrlSettings, offset: float = 0.0) -> None:
        self._settings = settings
        self._offset = offset
        self._pull = np.zeros(size, np.float32)
        self._root_of_squares = np.zeros(size, np.float32)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights, which are zero where the FTRL accumulator ``|z| <= l1``."""
        settings, z = self._settings, self._pull[features]
        denominator = (
            settings.beta + self._root_of_squares[features]
        ) / settings.alpha + settings.l2
        return (z.clip(-settings.l1, settings.l1) - z) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one example. Its feature indices must be unique."""
        weights = self.weights(features)
        old_sqrt_n = self._root_of_squares[features]
        gradient = (_sigmoid(self._offset + (weights * values).sum()) - label) * values
        self._root_of_squares[features] = new_sqrt_n = np.sqrt(
            old_sqrt_n**2 + gradient**2
        )
        self._pull[features] += (
            gradient - (new_sqrt_n - old_sqrt_n) / self._settings.alpha * weights
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> ToxicityModel:
    """Train a model to predict ``toxic`` (0 or 1) from ``text`` alone, joining on ``doc_id``.

    Rows with a null id, text or label are skipped. Examples are deduplicated by text and label to
    avoid overfitting to frequently copied texts. Sampling and ordering are hash-based, so training
    is deterministic. With no examples, the model predicts non-toxic for every text.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna().distinct()
    negatives, positives = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_examples_per_class)
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(negatives.union(positives))
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    )
    with temporary_folder(docs.sparkSession, "examples") as folder:
        examples = materialize_to_parquet(
            labelled_docs.select("text", "toxic").distinct(), folder
        )
        if not (num_examples := examples.count()):
            return ToxicityModel(
                np.array([_INTERCEPT_INDEX]), np.array([_PRIOR_MARGIN])
            )
        num_passes = min(
            math.ceil(settings.min_steps / num_examples), settings.max_passes
        )
        training_data = (
            examples.coalesce(1)
            .withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(num_passes))))
            .sortWithinPartitions("pass", F.xxhash64("pass", "text", "toxic"))
        )
        return ToxicityModel.from_table(
            map_partitions(
                training_data, partial(_train_partition, settings), _WEIGHT_SCHEMA
            )
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that ``text`` as a whole is toxic.

    Null or empty text is scored from the intercept alone. A row's score depends only on its text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def make_scorer() -> Callable[[pa.Array], dict]:
        weights = np.zeros(FEATURE_COUNT + 1)
        np.put(weights, *broadcast_model.value)
        nonzero_mask = weights != 0

        def score_batch(texts: pa.Array) -> dict:
            rows, features, values = hashed_features(texts, nonzero_mask)
            margins = np.bincount(rows, weights[features] * values, len(texts))
            return {output_col: _sigmoid(margins + weights[_INTERCEPT_INDEX])}

        return score_batch

    return with_udf_columns(docs, make_scorer, ["text"], f"{output_col} double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _train_partition(
    settings: FtrlSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    learner = FtrlLearner(FEATURE_COUNT + 1, settings, _PRIOR_MARGIN)
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_STEP):
            chunk = batch[start : start + _TEXTS_PER_STEP]
            rows, features, values = hashed_features(chunk["text"])
            row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            for row, label in enumerate(chunk["toxic"].to_pylist()):
                row_slice = slice(row_offsets[row], row_offsets[row + 1])
                learner.learn(
                    np.append(features[row_slice], _INTERCEPT_INDEX),
                    np.append(values[row_slice], 1),
                    label,
                )
    weights = learner.weights()
    weights[_INTERCEPT_INDEX] += _PRIOR_MARGIN
    yield {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
