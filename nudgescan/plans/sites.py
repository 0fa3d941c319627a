"""Queries that aggregate fetched pages by site."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.jobs.sites import scan_sites
from nudgescan.models.tabular import DetectorPair, FeatureTable, LinearDetector
from nudgescan.plans import inputs
from nudgescan.reports import sites
from nudgescan.sources.tables import PAGE_REQUESTS, PAGE_RESPONSES, WEB_ENDPOINTS
from nudgescan.storage.scratch import create_scratch_folder
from nudgescan.streaming.responses import follow_site_alerts


def fetch_outcomes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's readable fetches, and its unscored fetches by reason."""
    return sites.fetch_outcomes(inputs.responses(spark, data_dir))


def site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each site by the current state of its pages."""
    detector = LinearDetector.load(spark, data_dir)
    return sites.site_ratings(PAGE_RESPONSES.load(spark, data_dir), detector)


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most manipulative current pages for each site."""
    detector = LinearDetector.load(spark, data_dir)
    return sites.most_manipulative_pages(PAGE_RESPONSES.load(spark, data_dir), detector)


def persistent_urgency_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find urgency messages that a site still shows unchanged at least a week later."""
    detector = LinearDetector.load(spark, data_dir)
    return sites.persistent_urgency_passages(
        inputs.responses(spark, data_dir), detector
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disagreement between the two classifiers' page predictions for each site."""
    detectors = DetectorPair.load(spark, data_dir)
    return sites.verdict_disagreement(inputs.responses(spark, data_dir), detectors)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved vocabulary's coverage of each site's text."""
    features = FeatureTable.load(spark, data_dir)
    return sites.vocabulary_coverage_by_host(
        inputs.responses(spark, data_dir), features
    )


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses to track flagged pages per site and when each count reached three."""
    return follow_site_alerts(
        spark,
        PAGE_RESPONSES.path(data_dir),
        create_scratch_folder(spark, "alerts"),
        LinearDetector.load(spark, data_dir),
    )


def scan_whole_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl same-site links from the requested URLs and classify each page reached."""
    return scan_sites(
        spark,
        PAGE_REQUESTS.path(data_dir),
        create_scratch_folder(spark, "sites"),
        LinearDetector.load(spark, data_dir),
        WEB_ENDPOINTS.path(data_dir),
        settings=inputs.ENDPOINT_FETCH_SETTINGS,
    )
