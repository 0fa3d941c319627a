"""Queries that evaluate the saved classifiers and keyword lists against the annotations."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.models.selection import compare_models, fill_missing_models
from nudgescan.models.tabular import DetectorPair, LinearDetector
from nudgescan.operators import metrics
from nudgescan.operators.splits import TEST_FILTER, split_by_key
from nudgescan.plans import inputs
from nudgescan.reports import annotations


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and confusion matrix counts for both saved classifiers."""
    return fill_missing_models(
        metrics.confusion_counts(_scored(spark, data_dir), ["model"])
    )


def detector_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for both saved classifiers."""
    model_metrics = metrics.accuracy_and_auroc(_scored(spark, data_dir), ["model"])
    return fill_missing_models(
        model_metrics.select("model", "positives", "negatives", "auroc")
    )


def detector_auroc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUROC from a curve of about 1,000 points, without ranking the corpus."""
    return fill_missing_models(
        metrics.binned_auroc(_scored(spark, data_dir), ["model"])
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved classifiers and select the best by accuracy on held-out annotations."""
    held_out = split_by_key(inputs.corpus(spark, data_dir)).filter(TEST_FILTER)
    return compare_models(DetectorPair.load(spark, data_dir).scored(held_out))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear model's precision, recall and false positive rate per threshold."""
    detector = LinearDetector.load(spark, data_dir)
    return metrics.sweep_thresholds(detector.classify(inputs.corpus(spark, data_dir)))


def detector_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved linear model's calibration across ten probability bins."""
    detector = LinearDetector.load(spark, data_dir)
    return metrics.calibration(detector.classify(inputs.corpus(spark, data_dir)))


def detection_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection rates per annotated category for the keyword lists and classifiers."""
    detectors = DetectorPair.load(spark, data_dir)
    return annotations.category_detection(inputs.corpus(spark, data_dir), detectors)


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved linear model's highest-confidence misclassifications on the corpus."""
    detector = LinearDetector.load(spark, data_dir)
    return annotations.top_misclassifications(inputs.corpus(spark, data_dir), detector)


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count, whole-word match count and precision of each built-in keyword."""
    return annotations.keyword_hit_rates(inputs.corpus(spark, data_dir))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest discriminative words and phrases per category that the built-in lists miss."""
    return annotations.keyword_suggestions(inputs.corpus(spark, data_dir))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the five scalar features by label."""
    return annotations.feature_profile(inputs.corpus(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return DetectorPair.load(spark, data_dir).scored(inputs.corpus(spark, data_dir))
