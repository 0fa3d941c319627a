"""Crawl the live web into a response log that all downstream jobs read."""

import math
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nudgescan.functions.urls import is_web_url, url_host
from nudgescan.operators.pages import latest_per_url
from nudgescan.operators.redirects import MAX_REDIRECTS, redirect_target
from nudgescan.operators.skew import LookupTable, bloom_filter
from nudgescan.sources.http_client import TRANSIENT_ERRORS, FetchSettings, HttpClient
from nudgescan.sources.tables import PAGE_RESPONSES
from nudgescan.storage.files import exists, join_path, list_data_names
from nudgescan.storage.results import appending
from nudgescan.storage.scratch import reliable_checkpoint, temporary_folder

# Approximate URLs fetched per core between commits, which bounds the work lost on interruption.
URLS_PER_CORE = 5000
# Hosts that exceed this many URLs per connection in one step are spread over additional steps.
URLS_PER_CONNECTION = 250
MAX_STEPS_PER_HOST = 1000

_OUTPUT_BATCH_BYTES = 16 * 2**20
# "trail" holds a hash of the URL and cookies for each previous hop in a redirect chain.
_TARGET_SCHEMA = "url string, cookies string, trail array<bigint>"
_EXCHANGE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "status": pa.int32(),
        "redirect_url": pa.string(),
        "content_type": pa.string(),
        "content": pa.binary(),
        "transport_error": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "cookies": pa.string(),
        "trail": pa.list_(pa.int64()),
    }
)


def crawl(
    requests: DataFrame,
    log_folder: str,
    settings: FetchSettings,
    refetch_before: datetime | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` missing from the log, following redirects, and return the log.

    The log is read once to plan the steps. Each redirect is recorded as a separate exchange, and
    its target is added to the next step with the accumulated cookies. Per-host limits therefore
    apply to redirect targets too, and a target shared by many URLs in a step is fetched once.

    Redirects, transient errors and responses older than ``refetch_before`` do not count as
    fetched.
    """
    spark = requests.sparkSession
    log = _read_log(spark, log_folder)
    next_id = (log.agg(F.max("response_id")).first()[0] or 0) + 1
    with temporary_folder(spark, "frontier") as folder:
        step_paths = _plan_steps(
            _missing_urls(requests, log, refetch_before), folder, settings
        )
        pending_redirects = []
        while step_paths or pending_redirects:
            planned = (
                [spark.read.schema(_TARGET_SCHEMA).parquet(step_paths.pop(0))]
                if step_paths
                else []
            )
            targets = reduce(DataFrame.unionByName, planned + pending_redirects)
            with appending(_fetch(targets, next_id, settings), log_folder) as exchanges:
                next_id = exchanges.agg(F.max("response_id")).first()[0] + 1
                next_targets = reliable_checkpoint(_next_redirect_targets(exchanges))
            pending_redirects = [] if next_targets.isEmpty() else [next_targets]
    return _read_log(spark, log_folder)


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    if exists(spark, folder):
        return PAGE_RESPONSES.read(spark, folder)
    return spark.createDataFrame([], PAGE_RESPONSES.schema).limit(0)


def _missing_urls(
    requests: DataFrame, log: DataFrame, refetch_before: datetime | None
) -> DataFrame:
    urls = reliable_checkpoint(
        requests.select("url").where(is_web_url(F.col("url"))).distinct()
    )
    if refetch_before is not None:
        log = log.where(F.col("fetched_at") >= refetch_before)
    is_transient = F.coalesce(
        F.col("transport_error").isin(*TRANSIENT_ERRORS), F.lit(False)
    )
    is_final = (redirect_target().isNull() & ~is_transient).alias("is_final")
    fetched_urls = latest_per_url(bloom_filter(log, urls, "url"), is_final).where(
        "is_final"
    )
    return reliable_checkpoint(urls.join(fetched_urls, "url", "left_anti"))


def _plan_steps(urls: DataFrame, folder: str, settings: FetchSettings) -> list[str]:
    """Write the URLs once, partitioned by crawl step, and return the partition paths in order.

    High-volume hosts get additional steps, while all other hosts finish in the initial steps.
    """
    spark = urls.sparkSession
    base_steps = math.ceil(
        urls.count() / (URLS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    host_steps = F.ceil(
        F.count("*") / (URLS_PER_CONNECTION * settings.connections_per_host)
    )
    with_host = urls.withColumn("host", url_host(F.col("url")))
    by_host = with_host.groupBy("host").agg(
        F.least(host_steps, F.lit(MAX_STEPS_PER_HOST)).alias("steps")
    )
    high_volume_hosts = LookupTable.build(
        by_host.where(F.col("steps") > base_steps), "host"
    )
    step = F.pmod(F.hash("url"), F.coalesce("steps", F.lit(base_steps))).alias("step")
    scheduled_urls = high_volume_hosts.attach(with_host).select("url", step)
    scheduled_urls.repartition("step").write.partitionBy("step").parquet(folder)
    names = sorted(
        list_data_names(spark, folder), key=lambda name: int(name.removeprefix("step="))
    )
    return [join_path(folder, name) for name in names]


def _next_redirect_targets(exchanges: DataFrame) -> DataFrame:
    """Return redirect targets, dropping chains that are too long or loop (same URL and cookies)."""
    targets = exchanges.select(redirect_target().alias("url"), "cookies", "trail")
    is_loop = F.array_contains("trail", F.xxhash64("url", "cookies"))
    return targets.where(
        is_web_url(F.col("url")) & ~is_loop & (F.size("trail") <= MAX_REDIRECTS)
    )


def _fetch(targets: DataFrame, first_id: int, settings: FetchSettings) -> DataFrame:
    """Return one exchange per URL, using at most ``connections_per_host`` tasks for each host."""
    num_tasks = targets.sparkSession.sparkContext.defaultParallelism

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = (target for batch in batches for target in batch.to_pylist())
        buffer, buffered_bytes = [], 0
        for i, exchange in enumerate(HttpClient(settings).exchanges(targets)):
            buffer.append(
                {**exchange, "response_id": first_id + i * num_tasks + exchange["task"]}
            )
            buffered_bytes += len(exchange["url"]) + len(exchange.get("content", b""))
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _EXCHANGE_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _EXCHANGE_SCHEMA)

    # When chains converge on a URL, keep the shortest, since it has the most redirects remaining.
    trail = F.coalesce("trail", F.array()).alias("trail")
    shortest_chain = F.min(F.struct(F.size(trail), trail, "cookies")).alias("chain")
    updated_trail = F.array_append("chain.trail", F.xxhash64("url", "chain.cookies"))
    url_hash = F.xxhash64("url")
    return (
        targets.groupBy("url")
        .agg(shortest_chain)
        .select("url", "chain.cookies", updated_trail.alias("trail"))
        .withColumn("host", url_host(F.col("url")))
        .repartition(
            num_tasks, "host", F.pmod(url_hash, F.lit(settings.connections_per_host))
        )
        .sortWithinPartitions(url_hash)
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(fetch_partition, from_arrow_schema(_EXCHANGE_SCHEMA))
        .withColumn("stored_at", F.current_timestamp())
    )
