"""Page text extraction from recorded HTTP responses.

A response log may contain duplicate rows. The extraction operators deduplicate only within each
Arrow batch, which needs no shuffle and limits repeated scoring of heavily duplicated responses.
Callers score first, then remove the remaining duplicates with :func:`deduplicate_response_rows`
on just the columns they need.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescan.batches import configure_arrow_batch_size
from nudgescan.functions.expressions import with_column_no_pushdown
from nudgescan.functions.markup import body_passages, body_text, decode_body, html_text
from nudgescan.functions.urls import OK_STATUS
from nudgescan.operators.skew import bloom_filter
from nudgescan.sources.tables import repartition_if_small

HAS_TEXT = "text != ''"
# Columns required to identify the latest response for a URL.
RESPONSE_KEYS = ("url", "fetched_at", "response_id")

Transformation = Callable[[DataFrame], DataFrame]


def page_body() -> Column:
    """Return the response body for status 200 (empty if missing), or null for other statuses."""
    return F.when(F.col("status") == OK_STATUS, F.coalesce("content", F.lit(b"")))


def with_text(responses: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text``: null for non-200 responses, '' for pages without text."""
    configure_arrow_batch_size(responses.sparkSession)
    texts = _null_if_duplicate(F.array(body_text(page_body())))
    return responses.withColumn("text", F.explode(texts)).drop("content")


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode ``content`` into ``encoding`` and ``html`` for any status, dropping null bodies."""
    configure_arrow_batch_size(responses.sparkSession)
    decoded = _null_if_duplicate(F.array(decode_body(F.col("content"))))
    return (
        responses.dropna(subset="content")
        .select("*", F.inline(decoded))
        .drop("content")
    )


def with_html_text(pages: DataFrame) -> DataFrame:
    """Replace the decoded ``html`` column with its extracted ``text``."""
    configure_arrow_batch_size(pages.sparkSession)
    return with_column_no_pushdown(pages, "text", html_text(F.col("html"))).drop("html")


def extract_readable_pages(responses: DataFrame) -> DataFrame:
    """Extract ``text`` from status 200 responses and keep the rows where it is non-empty."""
    return with_text(responses.filter(F.col("status") == OK_STATUS)).filter(HAS_TEXT)


def with_passages(responses: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``passages`` array, which is empty for non-200 responses."""
    configure_arrow_batch_size(responses.sparkSession)
    passage_arrays = _null_if_duplicate(
        F.array(body_passages(F.coalesce(page_body(), F.lit(b""))))
    )
    return responses.withColumn("passages", F.explode(passage_arrays)).drop("content")


def explode_passages(responses: DataFrame) -> DataFrame:
    """Explode readable pages into one row per passage, with ``text`` and 1-based ``passage_no``."""
    configure_arrow_batch_size(responses.sparkSession)
    passages = _null_if_duplicate(body_passages(page_body()))
    return (
        responses.filter(F.col("status") == OK_STATUS)
        .select("*", F.posexplode(passages).alias("passage_no", "text"))
        .withColumn("passage_no", F.col("passage_no") + 1)
        .drop("content")
    )


def deduplicate_response_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``response_id`` and the given columns, and drop duplicate rows."""
    return df.select("response_id", *columns).distinct()


def deduplicate_by_response_id(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``response_id`` and the given columns, keeping one row per ID.

    Unlike :func:`deduplicate_response_rows`, this never hashes or compares large text columns.
    """
    projected = df.select("response_id", *columns)
    return projected.repartition("response_id").dropDuplicates(["response_id"])


def latest_per_url(responses: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``url`` and the given columns from the latest response for each URL.

    Ties are broken by the highest ``response_id``. Partial aggregation before the shuffle reduces
    duplicates and skew from hot URLs.
    """
    latest = F.max_by(F.struct(*columns), F.struct("fetched_at", "response_id"))
    return (
        responses.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")
    )


def transform_latest_responses(
    responses: DataFrame, transform: Transformation, urls: DataFrame | None = None
) -> DataFrame:
    """Apply ``transform`` to the latest response for each URL.

    If given, ``urls`` is applied as a Bloom filter, so the result may include a few other URLs.

    The latest responses are identified without reading their bodies and then transformed in the
    scan stage, so only the transformed rows are sorted and shuffled. ``transform`` must preserve
    every response and its ``RESPONSE_KEYS``.
    """
    candidates = responses if urls is None else bloom_filter(responses, urls, "url")
    latest = latest_per_url(candidates, "response_id")
    transformed = transform(
        bloom_filter(repartition_if_small(responses), latest, "response_id")
    )
    return latest_per_url(transformed, *transformed.drop("url", "fetched_at").columns)


def _null_if_duplicate(values: Column) -> Column:
    """Null out ``values`` for repeated responses in an Arrow batch, so exploding drops them."""

    @F.arrow_udf("boolean")
    def is_first(response_ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(response_ids), bool)
        mask[np.unique(response_ids, return_index=True)[1]] = True
        return pa.array(mask)

    return F.when(is_first("response_id"), values)
