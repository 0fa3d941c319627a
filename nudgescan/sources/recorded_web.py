"""Serve requests from a log of recorded HTTP exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.functions.urls import is_web_url
from nudgescan.operators.pages import (
    RESPONSE_KEYS,
    Transformation,
    transform_latest_responses,
    latest_per_url,
    with_text,
)
from nudgescan.operators.redirects import resolve_redirect_chains, with_final_url
from nudgescan.operators.skew import (
    LookupTable,
    bloom_filter,
    compute_per_distinct_key,
    prefilter_by_ids,
)
from nudgescan.sources.tables import repartition_if_small
from nudgescan.storage.results import append_missing_keys
from nudgescan.storage.scratch import reliable_checkpoint


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class RecordedWeb:
    """Replays a response log, serving the latest response for each URL.

    Methods take distinct rows with a ``url``, follow redirects, and preserve every input row. Each
    page is processed once, in the task that reads it, regardless of how many requests or redirects
    point to it. Unrequested pages and superseded responses are filtered out at the scan.
    """

    def __init__(self, responses: DataFrame, chains: LookupTable | None = None) -> None:
        self._responses = responses
        self._chains = chains or resolve_redirect_chains(responses)

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add the final response's ``status`` and ``content``, or an ``error`` on failure."""
        fetched = self._visit(requests, _identity, "transport_error")
        has_response = F.col("status").isNotNull()
        error = (
            F.when(~is_web_url(F.col("url")), "invalid_url")
            .when(F.col("final_url").isNull(), "too_many_redirects")
            .when(~has_response, F.coalesce("transport_error", F.lit("unreachable")))
        )
        content = F.when(has_response, F.col("content"))
        return fetched.select(
            *requests.columns, "status", content.alias("content"), error.alias("error")
        )

    def read(
        self, requests: DataFrame, transform: Transformation = _identity
    ) -> DataFrame:
        """Add the ``text`` of each request's final page, or null unless its status is 200.

        ``transform`` can replace ``text`` with derived columns before the shuffle.
        """
        return self.digest(
            requests, lambda pages: transform(with_text(pages).drop("status"))
        )

    def digest(self, requests: DataFrame, transform: Transformation) -> DataFrame:
        """Add the columns that ``transform`` derives from the final ``status`` and ``content``.

        ``transform`` must preserve every response row and its ``RESPONSE_KEYS``. The added columns
        are null for requests without a final response.
        """
        return self._visit(requests, transform).drop("final_url")

    def remembering_reader(
        self, transform: Transformation, cache_path: str
    ) -> Transformation:
        """Return a version of :meth:`read` that caches results across batches in a keyed table.

        Each page is transformed only on its first request, and the cache persists across restarts.
        A batch with few cache misses reads only the log's row groups that may contain those pages.
        """
        latest = latest_per_url(self._responses, "response_id")
        latest_ids = LookupTable.build(
            latest.withColumnRenamed("url", "final_url"), "final_url"
        )

        def compute_missing(missing: DataFrame) -> DataFrame:
            missing = reliable_checkpoint(missing)
            pages = prefilter_by_ids(
                repartition_if_small(self._responses), missing, "response_id"
            )
            results = transform(with_text(pages).select("response_id", "text"))
            return results.dropDuplicates(["response_id"]).join(
                missing, "response_id", "left_semi"
            )

        def get_or_compute(ids: DataFrame) -> DataFrame:
            ids = reliable_checkpoint(ids)
            cached = append_missing_keys(
                ids.select("response_id"), "response_id", cache_path, compute_missing
            )
            return ids.join(
                bloom_filter(cached, ids, "response_id").hint("merge"), "response_id"
            )

        def read(requests: DataFrame) -> DataFrame:
            resolved = latest_ids.attach(self._route(requests))
            return compute_per_distinct_key(
                resolved, "response_id", get_or_compute
            ).drop("final_url", "response_id")

        return read

    def _visit(
        self, requests: DataFrame, transform: Transformation, *extra_cols: str
    ) -> DataFrame:
        responses = self._responses.select(
            *RESPONSE_KEYS, "status", "content", *extra_cols
        )

        def transform_pages(urls: DataFrame) -> DataFrame:
            requested = reliable_checkpoint(urls.withColumnRenamed("final_url", "url"))
            pages = transform_latest_responses(responses, transform, requested).drop(
                "response_id"
            )
            return requested.join(pages.hint("merge"), "url").withColumnRenamed(
                "url", "final_url"
            )

        return compute_per_distinct_key(
            self._route(requests), "final_url", transform_pages
        )

    def _route(self, requests: DataFrame) -> DataFrame:
        return with_final_url(requests, self._chains).withColumn(
            "final_url", F.when(is_web_url(F.col("url")), F.col("final_url"))
        )
