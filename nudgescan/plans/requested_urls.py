"""Queries that process the URLs submitted for analysis."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.jobs import requested_urls as jobs
from nudgescan.models.tabular import LinearDetector
from nudgescan.operators.redirects import redirect_outcomes
from nudgescan.operators.verdicts import analyze_request_pages
from nudgescan.plans import inputs
from nudgescan.reports.monitoring import daily_request_counts
from nudgescan.sources.annotation_files import FIELDS
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.sources.tables import (
    LABELED_TEXTS,
    PAGE_REQUESTS,
    PAGE_RESPONSES,
    WEB_ENDPOINTS,
)
from nudgescan.storage.scratch import create_scratch_folder
from nudgescan.streaming.requested_urls import follow_requests


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the redirect chain of each recorded URL, reporting loops and missing targets."""
    return redirect_outcomes(PAGE_RESPONSES.load(spark, data_dir))


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded status and body, or the fetch error, for each requested URL."""
    return jobs.fetch_requests(spark, *_resolve_paths(spark, data_dir))


def fetch_live_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each requested URL from the live web and return its status and body, or the error."""
    response_log_dir = create_scratch_folder(spark, "responses")
    return jobs.crawl_requests(spark, PAGE_REQUESTS.path(data_dir), response_log_dir)


def rehearse_live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crawling each requested URL against the servers defined in the endpoints table."""
    requests_path, _, output_dir = _resolve_paths(spark, data_dir)
    endpoints_path = WEB_ENDPOINTS.path(data_dir)
    return jobs.rehearse_crawl(
        spark, requests_path, endpoints_path, output_dir, inputs.ENDPOINT_FETCH_SETTINGS
    )


def scrape_requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page text for each requested URL."""
    return jobs.scrape_requests(spark, *_resolve_paths(spark, data_dir))


def analyze_requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved linear model's prediction and the sentiment label for each request."""
    return jobs.analyze_requests(
        spark,
        *_resolve_paths(spark, data_dir),
        LinearDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )


def analyze_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same results as ``analyze_requested_pages`` from a stream of requests."""
    return follow_requests(
        spark,
        *_resolve_paths(spark, data_dir),
        LinearDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )


def train_and_analyze_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: train a detector on the annotation files, then analyze each request."""
    return jobs.train_and_analyze(
        spark,
        inputs.corpus_folder(spark, data_dir),
        *_resolve_paths(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
        FIELDS,
    )


def report_page_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each requested URL's score and manipulation categories, with an example of each."""
    return jobs.report_patterns(
        spark,
        LABELED_TEXTS.path(data_dir),
        *_resolve_paths(spark, data_dir),
        LinearDetector.load(spark, data_dir),
    )


def daily_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed, flagged and positive-sentiment requests per day."""
    results = analyze_request_pages(
        PAGE_REQUESTS.load(spark, data_dir)
        .select("request_id", "url", "requested_at")
        .distinct(),
        RecordedWeb(PAGE_RESPONSES.load(spark, data_dir)),
        LinearDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )
    return daily_request_counts(results)


def _resolve_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the paths of the requests, the response log and a new scratch output directory."""
    output_dir = create_scratch_folder(spark, "results")
    return PAGE_REQUESTS.path(data_dir), PAGE_RESPONSES.path(data_dir), output_dir
