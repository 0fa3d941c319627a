"""Redirect chain resolution using iterative self-joins on the recorded redirects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescan.functions.urls import is_redirect_status
from nudgescan.operators.pages import latest_per_url
from nudgescan.operators.skew import LookupTable, compute_per_distinct_key

MAX_REDIRECTS = 30
# Broadcast joins need no shuffle, so several can run in a single pass.
_BROADCAST_JUMPS_PER_PASS = 5


def resolve_redirect_chains(responses: DataFrame) -> LookupTable:
    """Build a lookup table of ``final_url`` and ``hops`` for each redirecting ``url``.

    Cycles and chains over the limit get more than ``MAX_REDIRECTS`` hops. Each pass joins the
    unresolved chains to the chains found so far (pointer jumping), at least doubling the depth
    covered. Reaching the limit takes at most five passes, each over the redirects only.
    """
    redirects = _latest_redirect_targets(responses).dropna(subset="final_url")
    chains = LookupTable.build(
        redirects.selectExpr("url", "final_url", "1 AS hops"), "url"
    )
    depth = 1
    while depth <= MAX_REDIRECTS:
        is_unresolved = F.col("hops") == depth
        frontier = chains.rows.filter(is_unresolved).toDF("start", "url", "walked")
        if depth > 1 and frontier.isEmpty():
            break
        num_joins = _BROADCAST_JUMPS_PER_PASS if chains.fits_broadcast else 1
        for _ in range(num_joins):
            frontier = chains.attach(frontier).selectExpr(
                "start",
                "coalesce(final_url, url) AS url",
                "walked + coalesce(hops, 0) AS walked",
            )
        chains = LookupTable.build(
            chains.rows.filter(~is_unresolved).union(frontier), "url"
        )
        depth *= num_joins + 1
    return chains


def with_final_url(df: DataFrame, chains: LookupTable) -> DataFrame:
    """Add ``final_url`` for each ``url``, or null past the hop limit. Rows must be distinct."""
    final_url = F.when(F.col("hops").isNull(), F.col("url")).otherwise(
        _final_url_within_limit()
    )
    return chains.attach(df).withColumn("final_url", final_url).drop("hops")


def redirect_outcomes(responses: DataFrame) -> DataFrame:
    """Resolve each recorded URL and label it 'resolved', 'dead_end' or 'too_many_redirects'."""
    latest_targets = _latest_redirect_targets(responses)
    direct = latest_targets.filter(F.col("final_url").isNull()).selectExpr(
        "url", "url AS final_url", "0 AS hops", "response_id"
    )
    destinations = direct.select("final_url", "response_id")
    chains = resolve_redirect_chains(responses).rows.withColumn(
        "final_url", _final_url_within_limit()
    )
    redirected = compute_per_distinct_key(
        chains, "final_url", lambda urls: urls.join(destinations, "final_url")
    )
    outcome = (
        F.when(F.col("final_url").isNull(), "too_many_redirects")
        .when(F.col("response_id").isNull(), "dead_end")
        .otherwise("resolved")
    )
    return direct.unionByName(redirected).select(
        "url",
        outcome.alias("outcome"),
        F.least("hops", F.lit(MAX_REDIRECTS)).alias("hops"),
        "final_url",
        "response_id",
    )


def redirect_target() -> Column:
    """Return the redirect target URL, or null if the response is not a redirect."""
    return F.when(is_redirect_status(F.col("status")), F.col("redirect_url"))


def _latest_redirect_targets(responses: DataFrame) -> DataFrame:
    return latest_per_url(
        responses, "response_id", redirect_target().alias("final_url")
    )


def _final_url_within_limit() -> Column:
    return F.when(F.col("hops") <= MAX_REDIRECTS, F.col("final_url"))
