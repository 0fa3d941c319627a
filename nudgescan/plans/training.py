"""Model training queries."""

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.concurrency import map_concurrently
from nudgescan.jobs.corpus import train_from_files, train_tables
from nudgescan.models.categories import predict_categories
from nudgescan.models.experiments import (
    cross_validate,
    measure_feature_sets,
    search_linear_settings,
)
from nudgescan.models.inspection import forest_importances, keyword_coefficients
from nudgescan.models.trained import (
    TrainedDetector,
    apply_classifier,
    score_with_detectors,
)
from nudgescan.models.training import Trainer, logistic_regression, random_forest
from nudgescan.operators.corpus import filter_valid_labels
from nudgescan.operators.splits import split_by_key
from nudgescan.plans import inputs
from nudgescan.sources.annotation_files import FIELDS
from nudgescan.sources.tables import DOCUMENTS
from nudgescan.storage.scratch import create_scratch_folder


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector from annotation files, save it and return its metrics."""
    corpus_dir = inputs.corpus_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "training")
    return train_from_files(spark, corpus_dir, output_dir, fields=FIELDS).metrics


def train_detector_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers, reload them from detector tables and return their test metrics."""
    models_dir = create_scratch_folder(spark, "models")
    return train_tables(
        spark, inputs.corpus_folder(spark, data_dir), models_dir, FIELDS
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training set and score the test set."""
    return _held_out_scores(spark, data_dir, logistic_regression())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score the test set."""
    return _held_out_scores(spark, data_dir, random_forest())


def save_and_reload_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with both detectors, before and after a save/load round trip."""
    trained_detectors = Trainer.prepare(_load_examples(spark, data_dir)).fit_detectors()

    def save_and_reload(detector: TrainedDetector) -> TrainedDetector:
        model_dir = create_scratch_folder(spark, detector.name)
        detector.save(spark, model_dir)
        return TrainedDetector.load(spark, model_dir)

    reloaded_detectors = map_concurrently(
        spark, save_and_reload, trained_detectors.values()
    )
    detectors = {
        **trained_detectors,
        **{f"{detector.name}_loaded": detector for detector in reloaded_detectors},
    }
    comparison_structs = [
        F.expr(f"struct('{name}' AS model, {name} AS before, {name}_loaded AS after)")
        for name in trained_detectors
    ]
    return (
        score_with_detectors(DOCUMENTS.load(spark, data_dir, spread=True), detectors)
        .select("doc_id", F.inline(F.array(*comparison_structs)))
        .selectExpr(
            "model",
            "doc_id",
            "before.probability AS probability_before",
            "after.probability AS probability_after",
            "after.predicted != 0 AS prediction",
            "after.predicted = before.predicted AS same_class",
        )
    )


def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the category classifier and predict a category for each test set annotation."""
    return predict_categories(split_by_key(inputs.corpus(spark, data_dir)))


def cross_validate_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both classifiers with five-fold cross-validation and return per-fold metrics."""
    return cross_validate(_load_examples(spark, data_dir))


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy by vocabulary size and regularization, flagging the best pair."""
    return search_linear_settings(_load_examples(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much keyword scores and TF-IDF features each contribute to the detector."""
    return measure_feature_sets(_load_examples(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return the importances of its term and scalar features."""
    trainer = Trainer.prepare(_load_examples(spark, data_dir))
    (forest,) = trainer.fit(random_forest())
    return forest_importances(spark, forest, trainer.vocabulary.feature_names)


def fit_keyword_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the keyword scores and return the coefficient for each keyword list."""
    return keyword_coefficients(inputs.corpus(spark, data_dir))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_key(
        filter_valid_labels(inputs.corpus(spark, data_dir)).drop("category")
    )


def _held_out_scores(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    trainer = Trainer.prepare(_load_examples(spark, data_dir))
    (model,) = trainer.fit(classifier)
    return apply_classifier(model, trainer.test_vectors()).selectExpr(
        "text_id", "label_index", "predicted AS prediction", "probability"
    )
