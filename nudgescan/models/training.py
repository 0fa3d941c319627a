"""Classifier training and model selection.

The input is a DataFrame of *examples* with a unique ``text_id``, a ``text``, the class label in
``label_index``, and the train/test split columns ``bucket`` and ``side``.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    Classifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.concurrency import map_concurrently
from nudgescan.models.detector import LOGISTIC_REGRESSION, RANDOM_FOREST
from nudgescan.models.selection import compare_models
from nudgescan.models.trained import TextFeatures, TrainedDetector, apply_classifier
from nudgescan.models.vocabulary import Vocabulary
from nudgescan.operators.features import add_text_features
from nudgescan.operators.splits import SEED, TEST_FILTER, TRAIN_FILTER
from nudgescan.storage.scratch import cached, reliable_checkpoint

MAX_ROWS_PER_PARTITION = 250_000
# Below this row count, task startup takes longer than the gradient computation.
MIN_ROWS_PER_GRADIENT_TASK = 50_000

FeatureRows = Literal["all", "train"]


def logistic_regression(
    penalty: float = 0.0, max_iterations: int = 20
) -> LogisticRegression:
    """Create a logistic regression on standardized features (multinomial for 3+ classes)."""
    return LogisticRegression(
        labelCol="label_index", regParam=penalty, maxIter=max_iterations
    )


def random_forest(trees: int = 20, seed: int = SEED) -> RandomForestClassifier:
    """Create a random forest with bootstrap sampling, Gini impurity and a maximum depth of 5."""
    return RandomForestClassifier(labelCol="label_index", numTrees=trees, seed=seed)


CLASSIFIERS = {LOGISTIC_REGRESSION: logistic_regression, RANDOM_FOREST: random_forest}


class TrainingResult(NamedTuple):
    """The selected detector and one row of metrics per candidate classifier."""

    detector: TrainedDetector
    metrics: DataFrame


@dataclass(frozen=True)
class Trainer:
    """Trains classifiers on examples vectorized with a fitted vocabulary."""

    examples: DataFrame
    vocabulary: Vocabulary
    vectorizer: PipelineModel

    @classmethod
    def prepare(
        cls, examples: DataFrame, fit_features_on: FeatureRows = "all"
    ) -> "Trainer":
        """Fit the vocabulary and IDF on all examples, or on the training set only."""
        corpus = {"all": examples, "train": examples.filter(TRAIN_FILTER)}[
            fit_features_on
        ]
        vocabulary = Vocabulary.fit(add_text_features(corpus))
        return cls(examples, vocabulary, vocabulary.vectorizer())

    def fit(self, *classifiers: Classifier) -> list[ClassificationModel]:
        """Vectorize the training set once and fit each classifier on it."""
        train_df = repartition_deterministically(
            self.examples.filter(TRAIN_FILTER), self.vocabulary.corpus_rows
        )
        train_vectors = self._vectors(train_df).select("label_index", "features")
        with cached(train_vectors) as row_count:
            return fit_concurrently(classifiers, train_vectors, row_count)

    def fit_detectors(self) -> dict[str, TrainedDetector]:
        """Fit one detector per classifier type and return them keyed by name."""
        models = self.fit(*(factory() for factory in CLASSIFIERS.values()))
        detectors = [
            TrainedDetector(TextFeatures(), self.vectorizer, model) for model in models
        ]
        return {detector.name: detector for detector in detectors}

    def test_vectors(self) -> DataFrame:
        """Return the test set with a ``features`` column."""
        return self._vectors(self.examples.filter(TEST_FILTER))

    def _vectors(self, df: DataFrame) -> DataFrame:
        return self.vectorizer.transform(add_text_features(df)).select(
            *df.columns, "features"
        )


def train_and_select(
    examples: DataFrame, fit_features_on: FeatureRows = "all"
) -> TrainingResult:
    """Fit both classifiers and select the one with the higher test accuracy."""
    trainer = Trainer.prepare(examples, fit_features_on)
    detectors = trainer.fit_detectors()
    classifiers = {name: detector.classifier for name, detector in detectors.items()}
    scored = score_with_classifiers(
        trainer.test_vectors(), classifiers, "model", score="raw_score"
    )
    corpus_count, train_count = examples.selectExpr(
        "count(*)", f"count_if({TRAIN_FILTER})"
    ).first()
    metrics = reliable_checkpoint(
        compare_models(scored).select(
            "model",
            F.lit(corpus_count).cast("bigint").alias("corpus_rows"),
            F.lit(len(trainer.vocabulary.feature_names)).alias("feature_count"),
            F.lit(train_count).cast("bigint").alias("train_rows"),
            "test_rows",
            "accuracy",
            "auroc",
            "selected",
        )
    )
    return TrainingResult(detectors[metrics.filter("selected").first().model], metrics)


def fit_concurrently(
    classifiers: Iterable[Classifier], vectors: DataFrame, row_count: int
) -> list[ClassificationModel]:
    """Fit classifiers concurrently on one cached DataFrame of about ``row_count`` rows."""
    coalesced = vectors.coalesce(row_count // MIN_ROWS_PER_GRADIENT_TASK + 1)

    def fit(classifier: Classifier) -> ClassificationModel:
        return classifier.fit(
            coalesced if isinstance(classifier, LogisticRegression) else vectors
        )

    return map_concurrently(vectors.sparkSession, fit, classifiers)


def score_with_classifiers(
    vectors: DataFrame,
    classifiers: Mapping[str, ClassificationModel],
    name_col: str,
    score: Literal["probability", "raw_score"] = "probability",
) -> DataFrame:
    """Score vectors for evaluation in one pass, returning a row per input row and classifier."""
    for name, classifier in classifiers.items():
        result = F.struct(
            F.lit(name).alias(name_col), "predicted", F.col(score).alias("score")
        )
        vectors = apply_classifier(classifier, vectors).select(
            *vectors.columns, result.alias(f"_{name}")
        )
    return vectors.select(
        "label_index", F.inline(F.array(*(f"_{name}" for name in classifiers)))
    )


def repartition_deterministically(examples: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by ``text_id`` so seeded training is reproducible on any cluster.

    The partition count depends only on the row count. For smaller inputs it scales with the square
    root of the row count, balancing work per task against task overhead in each iteration.
    """
    num_partitions = max(
        1, math.sqrt(row_count / 1000), row_count / MAX_ROWS_PER_PARTITION
    )
    return examples.repartition(
        math.ceil(num_partitions), "text_id"
    ).sortWithinPartitions("text_id")
