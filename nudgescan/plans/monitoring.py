"""Queries that monitor all fetched pages over time."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.models.tabular import FeatureTable, LinearDetector
from nudgescan.plans import inputs
from nudgescan.reports import monitoring
from nudgescan.sources.tables import PAGE_RESPONSES
from nudgescan.storage.scratch import create_scratch_folder
from nudgescan.streaming.responses import follow_hourly_counts


def sentiment_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by prediction and sentiment label."""
    return monitoring.count_by_prediction_and_sentiment(
        inputs.responses(spark, data_dir),
        LinearDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly keyword score drift relative to the annotated corpus."""
    corpus = inputs.corpus(spark, data_dir)
    return monitoring.keyword_drift(inputs.responses(spark, data_dir), corpus)


def approx_sites_analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of successfully fetched sites and URLs."""
    return monitoring.approx_crawl_coverage(PAGE_RESPONSES.load(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the scalar features and the detector's margin over all pages."""
    detector = LinearDetector.load(spark, data_dir)
    return monitoring.feature_percentiles(inputs.responses(spark, data_dir), detector)


def approx_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms on fetched pages that are missing from the saved vocabulary."""
    features = FeatureTable.load(spark, data_dir)
    return monitoring.frequent_unknown_terms(
        inputs.responses(spark, data_dir), features
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, failed and flagged pages per hour from a stream of responses."""
    return follow_hourly_counts(
        spark,
        PAGE_RESPONSES.path(data_dir),
        create_scratch_folder(spark, "hours"),
        LinearDetector.load(spark, data_dir),
    )
