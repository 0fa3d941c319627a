"""Simulate a crawl from a table of endpoint behavior, applying the crawler's limits.

No network access is needed: each URL's response is derived from its row. Only redirects are
resolved iteratively, because their targets depend on the cookies set earlier in the chain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.operators.redirects import MAX_REDIRECTS, redirect_target
from nudgescan.operators.skew import LookupTable
from nudgescan.sources.http_client import FetchSettings
from nudgescan.sources.recorded_web import RecordedWeb
from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import materialize_to_parquet, temporary_folder

# Broadcast joins need no shuffle, so several can run in one pass.
_BROADCAST_HOPS_PER_PASS = 8


def endpoint_web(endpoints: DataFrame, settings: FetchSettings) -> RecordedWeb:
    """Build a ``RecordedWeb`` from a ``web_endpoints`` table. Requests start without cookies."""
    request_error = F.when(F.col("resets") >= settings.tries, "connection_error").when(
        F.col("delay_ms") > 1000 * settings.timeout_seconds, "timeout"
    )
    error = request_error.when(
        F.length("content") > settings.max_body_bytes, "body_too_large"
    )
    responses = endpoints.select(
        F.col("endpoint_id").alias("response_id"),
        "url",
        F.timestamp_seconds(F.lit(0)).alias("fetched_at"),
        F.when(error.isNull(), F.col("status")).alias("status"),
        "content",
        error.alias("transport_error"),
    )
    redirect_rules = (
        endpoints.filter(request_error.isNull())
        .select(
            "url",
            "host",
            "sets_cookie",
            "consent_url",
            redirect_target().alias("target"),
        )
        .dropna(how="all", subset=["consent_url", "target"])
    )
    return RecordedWeb(responses, _chains(LookupTable.build(redirect_rules, "url")))


def _chains(redirect_rules: LookupTable) -> LookupTable:
    """Resolve each ``url`` that may redirect to its ``final_url`` and number of ``hops``.

    Each pass is materialized as a table. A checkpoint would propagate the planner's size estimate,
    which each salted join squares: after thirty hops, storing that number would take gigabytes.
    """
    chains = redirect_rules.rows.selectExpr(
        "url AS start", "url", "0 AS hops", "CAST(array() AS array<string>) AS cookies"
    )
    completed, hops = [], 0
    with temporary_folder(chains.sparkSession, "walks") as folder:
        while hops <= MAX_REDIRECTS and not chains.isEmpty():
            for _ in range(
                _BROADCAST_HOPS_PER_PASS if redirect_rules.fits_broadcast else 1
            ):
                chains, hops = _follow_redirect(redirect_rules.attach(chains)), hops + 1
            chains = materialize_to_parquet(chains, join_path(folder, f"hop-{hops}"))
            completed.append(chains.filter(F.col("hops") < hops))
            chains = chains.filter(F.col("hops") == hops)
        all_chains = reduce(DataFrame.union, completed, chains)
        return LookupTable.build(
            all_chains.selectExpr("start AS url", "url AS final_url", "hops"), "url"
        )


def _follow_redirect(chains: DataFrame) -> DataFrame:
    """Advance each chain by one redirect. ``cookies`` lists the hosts that have set a cookie."""
    needs_consent = "consent_url IS NOT NULL AND NOT array_contains(cookies, host)"
    next_url = f"if({needs_consent}, consent_url, target)"
    receives_cookie = f"sets_cookie AND NOT ({needs_consent})"
    return chains.selectExpr(
        "start",
        f"coalesce({next_url}, url) AS url",
        f"hops + int({next_url} IS NOT NULL) AS hops",
        f"if({receives_cookie}, array_union(cookies, array(host)), cookies) AS cookies",
    )
