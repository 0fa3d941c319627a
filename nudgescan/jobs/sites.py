"""Job that scans entire websites with a breadth-first crawl."""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.links import extract_same_host_links
from nudgescan.models.detector import Detector
from nudgescan.operators.pages import page_body, with_text
from nudgescan.operators.verdicts import analyze_texts, mark_failures
from nudgescan.sources.endpoint_web import endpoint_web
from nudgescan.sources.http_client import FetchSettings
from nudgescan.sources.live_web import crawl
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.sources.tables import PAGE_REQUESTS, WEB_ENDPOINTS
from nudgescan.storage.files import exists, join_path, publishing
from nudgescan.storage.scratch import reliable_checkpoint

_SCHEMA = "url string, prediction boolean, error string, links array<string>, depth int"


def scan_sites(
    spark: SparkSession,
    requests: str,
    output: str,
    detector: Detector,
    endpoints: str | None = None,
    max_depth: int | None = None,
    settings: FetchSettings | None = None,
) -> DataFrame:
    """Crawl same-host links from each requested URL and run the detector on every page.

    Pages are fetched from the live web, or from the ``endpoints`` table if given. The result has
    one row per URL at its minimum link depth, including failed fetches. Each depth is written
    atomically as a partition of ``output``, and a rerun resumes after the last completed one. Set
    ``max_depth`` for sites that generate an unbounded number of links.
    """
    web_factory = _make_web_factory(
        spark, endpoints, settings or FetchSettings(), output
    )
    frontier = PAGE_REQUESTS.read(spark, requests).select("url").dropna().distinct()
    for depth in count():
        if not exists(spark, join_path(output, f"depth={depth}")):
            frontier = reliable_checkpoint(frontier)
            if depth and frontier.isEmpty():
                break
            pages = web_factory(frontier).digest(
                frontier, partial(_analyze_pages, detector)
            )
            with publishing(spark, output, f"depth={depth}") as staging:
                mark_failures(pages).drop("sentiment").write.parquet(staging.path)
        visited = spark.read.schema(_SCHEMA).parquet(output)
        if depth == max_depth:
            break
        frontier = _get_unvisited_links(visited, depth)
    return visited.select("url", "depth", "prediction", "error")


def _get_unvisited_links(visited: DataFrame, depth: int) -> DataFrame:
    links = visited.filter(F.col("depth") == depth).select(
        F.explode("links").alias("url")
    )
    # Force a sort-merge join: URLs compress so well that Spark would underestimate the size of a
    # large table and broadcast it.
    return links.distinct().join(
        visited.select("url").hint("merge"), "url", "left_anti"
    )


def _make_web_factory(
    spark: SparkSession, endpoints: str | None, settings: FetchSettings, output: str
) -> Callable[[DataFrame], RecordedWeb]:
    """Return a function that maps a DataFrame of URLs to a ``RecordedWeb`` serving them."""
    if endpoints is None:
        return lambda urls: RecordedWeb(
            crawl(urls, join_path(output, "_crawl", "log"), settings)
        )
    recorded_web = endpoint_web(WEB_ENDPOINTS.read(spark, endpoints), settings)
    return lambda urls: recorded_web


def _analyze_pages(detector: Detector, pages: DataFrame) -> DataFrame:
    with_links = pages.withColumn(
        "links", extract_same_host_links(page_body(), F.col("url"))
    )
    return analyze_texts(with_text(with_links).drop("status"), detector)
