"""Jobs that produce one result row per request in a request table.

Failed fetches also produce a row. ``output`` is a keyed table, so a rerun processes only the
requests that are missing from it.
"""

from collections.abc import Sequence
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.concurrency import map_concurrently
from nudgescan.functions.labels import NO_CATEGORY
from nudgescan.jobs.corpus import train_from_files
from nudgescan.models.categories import MAX_CATEGORIES, CategoryModel
from nudgescan.models.detector import Detector
from nudgescan.operators.corpus import filter_categorized, clean_corpus
from nudgescan.operators.verdicts import analyze_request_pages
from nudgescan.reports.pages import page_patterns
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.endpoint_web import endpoint_web
from nudgescan.sources.http_client import FetchSettings
from nudgescan.sources.live_web import crawl
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.sources.tables import (
    LABELED_TEXTS,
    PAGE_REQUESTS,
    PAGE_RESPONSES,
    WEB_ENDPOINTS,
)
from nudgescan.storage.files import join_path
from nudgescan.storage.results import append_missing_keys, replace_table


def crawl_requests(
    spark: SparkSession,
    requests: str,
    responses: str,
    settings: FetchSettings | None = None,
    refetch_before: datetime | None = None,
) -> DataFrame:
    """Fetch the requested URLs from the live web, appending each exchange to the response log.

    Returns every request's final status and body, or its error.
    """
    requests_df = _read_distinct_requests(spark, requests)
    responses_df = crawl(
        requests_df, responses, settings or FetchSettings(), refetch_before
    )
    return RecordedWeb(responses_df).fetch(requests_df)


def rehearse_crawl(
    spark: SparkSession,
    requests: str,
    endpoints: str,
    output: str,
    settings: FetchSettings | None = None,
) -> DataFrame:
    """Simulate a crawl with the given settings against an endpoint table and store the results."""
    web = endpoint_web(
        WEB_ENDPOINTS.read(spark, endpoints), settings or FetchSettings()
    )
    return append_missing_keys(
        _read_distinct_requests(spark, requests), "request_id", output, web.fetch
    )


def fetch_requests(
    spark: SparkSession, requests: str, responses: str, output: str, batches: int = 1
) -> DataFrame:
    """Store the final status and body, or the error, of every requested URL.

    URLs are split into ``batches`` that commit separately, so an interruption loses at most one.
    """
    web = _load_recorded_web(spark, responses)
    requests_df = _read_distinct_requests(spark, requests)
    url_bucket = F.pmod(F.xxhash64("url"), F.lit(batches))
    for batch_id in range(batches):
        fetched_df = append_missing_keys(
            requests_df.filter(url_bucket == batch_id), "request_id", output, web.fetch
        )
    return fetched_df


def scrape_requests(
    spark: SparkSession, requests: str, responses: str, output: str
) -> DataFrame:
    """Store the page text of every requested URL."""
    web = _load_recorded_web(spark, responses)
    return append_missing_keys(
        _read_distinct_requests(spark, requests), "request_id", output, web.read
    )


def analyze_requests(
    spark: SparkSession,
    requests: str,
    responses: str,
    output: str,
    detector: Detector,
    sentiment_model: SentimentModel | None = None,
) -> DataFrame:
    """Store the verdict and the sentiment label of every requested URL."""
    web = _load_recorded_web(spark, responses)
    return append_missing_keys(
        _read_distinct_requests(spark, requests),
        "request_id",
        output,
        lambda pending_df: analyze_request_pages(
            pending_df, web, detector, sentiment_model
        ),
    )


def train_and_analyze(
    spark: SparkSession,
    corpus: str,
    requests: str,
    responses: str,
    output: str,
    sentiment_model: SentimentModel | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Train a detector on annotation files, then score every request with it.

    Publishes new versions of ``detector``, ``metrics`` and ``results`` in ``output``. Each new
    detector rescores all requests, so a version never mixes results from two models.
    """
    independent_steps = (
        lambda: train_from_files(spark, corpus, output, fields=fields).detector,
        lambda: _load_recorded_web(spark, responses),
    )
    detector, web = map_concurrently(spark, call, independent_steps)
    requests_df = _read_distinct_requests(spark, requests).withColumn(
        "model", F.lit(detector.name)
    )
    results_df = analyze_request_pages(requests_df, web, detector, sentiment_model)
    return replace_table(results_df, join_path(output, "results"))


def report_patterns(
    spark: SparkSession,
    annotations: str,
    requests: str,
    responses: str,
    output: str,
    detector: Detector,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Report each requested URL's score and manipulation categories, with an example of each.

    Fits the category model first, on the annotations only. Writes a versioned table to ``output``.
    """
    corpus_df = filter_categorized(
        clean_corpus(LABELED_TEXTS.read(spark, annotations, spread=True))
    )
    train_df = corpus_df.filter(F.col("category") != NO_CATEGORY).withColumn(
        "side", F.lit("train")
    )
    category_model = CategoryModel.fit(train_df, max_categories)
    urls_df = PAGE_REQUESTS.read(spark, requests).select("url").dropna().distinct()
    report_df = page_patterns(
        urls_df, _load_recorded_web(spark, responses), detector, category_model
    )
    return replace_table(report_df, output)


def _read_distinct_requests(spark: SparkSession, path: str) -> DataFrame:
    return PAGE_REQUESTS.read(spark, path).select("request_id", "url").distinct()


def _load_recorded_web(spark: SparkSession, path: str) -> RecordedWeb:
    return RecordedWeb(PAGE_RESPONSES.read(spark, path))
