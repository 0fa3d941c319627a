"""Streaming jobs that process each page request once, loading the models only once."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.models.detector import Detector
from nudgescan.operators.verdicts import (
    analyze_texts,
    analyze_request_pages,
    mark_failures,
)
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.http_client import FetchSettings
from nudgescan.sources.live_web import crawl
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.sources.tables import PAGE_REQUESTS, PAGE_RESPONSES
from nudgescan.storage.files import join_path
from nudgescan.storage.results import append_batch
from nudgescan.storage.scratch import temporary_folder
from nudgescan.streaming.runner import (
    BatchHandler,
    deduplicate_stream,
    reading_once,
    run_stream,
)

_RESULT_SCHEMA = (
    "request_id bigint, url string, requested_at timestamp, prediction boolean, "
    "sentiment string, error string"
)


def follow_requests(
    spark: SparkSession,
    requests: str,
    responses: str,
    output: str,
    detector: Detector,
    sentiment_model: SentimentModel | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append one result per incoming request, using the response log as of job start.

    A page is scored on its first request. The result is cached in ``<output>/_digests`` for later
    requests and runs, so different models require a different ``output``.
    """
    web = RecordedWeb(PAGE_RESPONSES.read(spark, responses))
    look_up_results = web.remembering_reader(
        lambda pages_df: analyze_texts(pages_df, detector, sentiment_model),
        join_path(output, "_digests", "pages"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(mark_failures(look_up_results(batch_df)), batch_id, output)

    return _run_request_stream(spark, requests, output, process_batch, poll_seconds)


def follow_live_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    detector: Detector,
    sentiment_model: SentimentModel | None = None,
    settings: FetchSettings | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append one result per incoming request, fetching its page from the live web."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "responses") as log_dir:
            web = RecordedWeb(crawl(batch_df, log_dir, settings or FetchSettings()))
            append_batch(
                analyze_request_pages(batch_df, web, detector, sentiment_model),
                batch_id,
                output,
            )

    return _run_request_stream(spark, requests, output, process_batch, poll_seconds)


def _run_request_stream(
    spark: SparkSession,
    requests: str,
    output: str,
    handler: BatchHandler,
    poll_seconds: int | None,
) -> DataFrame:
    requests_df = PAGE_REQUESTS.stream(spark, requests).select(
        "request_id", "url", "requested_at"
    )
    writer = deduplicate_stream(requests_df, "request_id").writeStream.foreachBatch(
        reading_once(handler)
    )
    run_stream(spark, writer, output, poll_seconds)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output).drop("batch")
