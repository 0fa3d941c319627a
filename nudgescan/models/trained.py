"""A detector as a Spark ML pipeline: text features, term counts, IDF, assembler, classifier."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    ClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.keywords import BUILT_IN_LISTS
from nudgescan.functions.vectors import positive_class_score
from nudgescan.models.detector import LOGISTIC_REGRESSION, RANDOM_FOREST
from nudgescan.operators.features import add_text_features
from nudgescan.storage.results import current_version, next_version


class TextFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds the text feature columns.

    Keyword lists are persisted with the stage, so editing the built-in lists does not affect
    saved models.
    """

    keywordLists = Param(
        Params._dummy(), "keywordLists", "the entries of each keyword list"
    )

    def __init__(self) -> None:
        super().__init__()
        self._set(
            keywordLists={
                name: list(keywords) for name, keywords in BUILT_IN_LISTS.items()
            }
        )

    @property
    def keyword_lists(self) -> dict[str, list[str]]:
        """Mapping of list name to keywords."""
        return self.getOrDefault(self.keywordLists)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_text_features(dataset, self.keyword_lists)


@dataclass(frozen=True)
class TrainedDetector:
    """The fitted pipeline stages required for inference."""

    text_features: TextFeatures
    vectorizer: PipelineModel
    classifier: ClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TrainedDetector":
        """Load the latest detector version from ``model_dir``."""
        pipeline = (
            PipelineModel.read().session(spark).load(current_version(spark, model_dir))
        )
        text_features, *vector_stages, classifier = pipeline.stages
        return cls(text_features, PipelineModel(vector_stages), classifier)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the detector as a standard ``PipelineModel`` in a new version of ``model_dir``."""
        pipeline = PipelineModel(
            [self.text_features, *self.vectorizer.stages, self.classifier]
        )
        with next_version(spark, model_dir) as version:
            pipeline.write().session(spark).save(version.path)

    @property
    def name(self) -> str:
        """Name of the classifier type."""
        is_forest = isinstance(self.classifier, RandomForestClassificationModel)
        return RANDOM_FOREST if is_forest else LOGISTIC_REGRESSION

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (true for any non-zero class) and the ``probability`` of class 1."""
        return score_with_detectors(df, {"_result": self}).select(
            *df.columns,
            "_result.probability",
            F.expr("_result.predicted != 0 AS prediction"),
        )


def apply_classifier(classifier: ClassificationModel, vectors: DataFrame) -> DataFrame:
    """Add the ``predicted`` class, plus the ``probability`` and ``raw_score`` of class 1."""
    return classifier.transform(vectors).select(
        *vectors.columns,
        F.col("prediction").cast("int").alias("predicted"),
        positive_class_score(F.col("probability")).alias("probability"),
        positive_class_score(F.col("rawPrediction")).alias("raw_score"),
    )


def score_with_detectors(
    df: DataFrame, detectors: Mapping[str, TrainedDetector]
) -> DataFrame:
    """Add one ``struct<predicted, probability>`` column per detector, named by its key.

    Consecutive detectors with the same keyword lists reuse the text features, which are the
    expensive part of scoring.
    """
    scored, applied_lists = df, None
    for output_col, detector in detectors.items():
        if detector.text_features.keyword_lists != applied_lists:
            scored = detector.text_features.transform(scored)
            applied_lists = detector.text_features.keyword_lists
        vectors = detector.vectorizer.transform(scored)
        scored = apply_classifier(detector.classifier, vectors).select(
            *scored.columns, F.struct("predicted", "probability").alias(output_col)
        )
    return scored.select(*df.columns, *detectors)
