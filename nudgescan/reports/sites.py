"""Site-level reports that aggregate a response log by host."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.expressions import with_column_no_pushdown
from nudgescan.functions.keywords import URGENCY, keyword_score
from nudgescan.functions.urls import OK_STATUS, is_redirect_status
from nudgescan.models.detector import Detector
from nudgescan.models.tabular import DetectorPair, FeatureTable, LinearDetector
from nudgescan.operators.features import KEYWORD_SCORES
from nudgescan.operators.pages import (
    HAS_TEXT,
    RESPONSE_KEYS,
    transform_latest_responses,
    deduplicate_response_rows,
    explode_passages,
    extract_readable_pages,
    with_text,
)
from nudgescan.operators.skew import top_n_per_group

PAGES_PER_SITE = 5
FALSE_URGENCY_AFTER = timedelta(weeks=1)


def fetch_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count fetches per host by outcome: readable, or the reason they were not."""
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(is_redirect_status(status), "redirect")
        .when(status != OK_STATUS, "bad_status")
        .when(F.expr(HAS_TEXT), "readable")
        .otherwise("no_text")
    )
    host_total = F.sum("responses").over(Window.partitionBy("host"))
    return (
        deduplicate_response_rows(
            with_text(responses_df), "host", "url", outcome.alias("outcome")
        )
        .groupBy("host", "outcome")
        .agg(F.count("*").alias("responses"), F.count_distinct("url").alias("urls"))
        .withColumn("share", F.col("responses") / host_total)
    )


def site_ratings(responses_df: DataFrame, detector: LinearDetector) -> DataFrame:
    """Compute flagged page counts and mean keyword scores per host from the latest responses."""
    is_readable = F.col("readable")
    return (
        _latest_predictions(responses_df, detector, *KEYWORD_SCORES)
        .groupBy("host")
        .agg(
            F.count("*").alias("urls"),
            F.count_if(is_readable).alias("readable"),
            F.count_if(is_readable & F.col("prediction")).alias("flagged"),
            F.avg(F.when(is_readable, F.col("prediction").cast("int"))).alias(
                "flagged_share"
            ),
            F.avg(F.when(is_readable, F.col("urgency_score"))).alias("mean_urgency"),
            F.avg(F.when(is_readable, F.col("scarcity_score"))).alias("mean_scarcity"),
            F.avg(F.when(is_readable, F.col("social_proof_score"))).alias(
                "mean_social_proof"
            ),
        )
    )


def most_manipulative_pages(
    responses_df: DataFrame, detector: LinearDetector, top_n: int = PAGES_PER_SITE
) -> DataFrame:
    """Return each host's top flagged pages by margin, using the latest response per URL."""
    flagged_df = _latest_predictions(responses_df, detector, "margin").filter(
        "readable AND prediction"
    )
    return top_n_per_group(
        flagged_df, "host", [F.desc("margin"), F.col("response_id")], top_n
    ).select("host", "place", "url", "response_id", "margin")


def persistent_urgency_passages(
    responses_df: DataFrame,
    detector: Detector,
    min_duration: timedelta = FALSE_URGENCY_AFTER,
) -> DataFrame:
    """Return flagged urgency passages seen verbatim on a host at least ``min_duration`` apart.

    Identical passages get identical predictions, so classification runs after aggregation, once
    for each of the few persistent passages.
    """
    passages_df = with_column_no_pushdown(
        explode_passages(responses_df), "lowered", F.lower("text")
    )
    urgent_df = passages_df.filter(keyword_score(F.col("lowered"), URGENCY) > 0)
    duration_micros = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    persistent_passages_df = (
        deduplicate_response_rows(urgent_df, "host", "text", "url", "fetched_at")
        .groupBy("host", "text")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("responses"),
            F.count_distinct("url").alias("urls"),
        )
        .filter(duration_micros >= min_duration // timedelta(microseconds=1))
    )
    return (
        detector.classify(persistent_passages_df)
        .filter("prediction")
        .select(*persistent_passages_df.columns)
        .withColumnRenamed("text", "passage")
    )


def verdict_disagreement(responses_df: DataFrame, detectors: DetectorPair) -> DataFrame:
    """Count readable pages per host flagged by both classifiers, only one, or neither."""
    linear_flag = F.col("linear_flags")
    forest_flag = F.col("forest_flags")
    return (
        deduplicate_response_rows(
            detectors.with_flags(extract_readable_pages(responses_df)),
            "host",
            linear_flag,
            forest_flag,
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("readable"),
            F.count_if(linear_flag & forest_flag).alias("both_flag"),
            F.count_if(linear_flag & ~forest_flag).alias("linear_only"),
            F.count_if(~linear_flag & forest_flag).alias("forest_only"),
            F.count_if(~linear_flag & ~forest_flag).alias("neither_flags"),
        )
        .withColumn("disagreement", F.expr("(linear_only + forest_only) / readable"))
    )


def vocabulary_coverage_by_host(
    responses_df: DataFrame, feature_table: FeatureTable
) -> DataFrame:
    """Count in-vocabulary tokens and distinct out-of-vocabulary terms per host."""
    pages_df = deduplicate_response_rows(
        feature_table.with_unknown_words(extract_readable_pages(responses_df)),
        "host",
        F.size("words_array").alias("tokens"),
        (F.size("words_array") - F.size("unknown_words")).alias("known_tokens"),
        F.array_distinct("unknown_words").alias("terms"),
    )
    # Append a null sentinel term per page to aggregate page totals and distinct terms in one pass.
    is_page_row = F.col("term").isNull()
    return (
        pages_df.withColumn("term", F.expr("explode(array_append(terms, NULL))"))
        .groupBy("host")
        .agg(
            F.count_if(is_page_row).alias("readable"),
            F.sum(F.when(is_page_row, F.col("tokens"))).alias("tokens"),
            F.sum(F.when(is_page_row, F.col("known_tokens"))).alias("known_tokens"),
            F.count_distinct("term").alias("unknown_terms"),
        )
        .withColumn("known_share", F.try_divide("known_tokens", "tokens"))
    )


def _latest_predictions(
    responses_df: DataFrame, detector: LinearDetector, *extra_cols: str
) -> DataFrame:
    """Return the latest ``host``, ``readable``, ``prediction`` and ``extra_cols`` for each URL."""
    select_exprs = [
        *RESPONSE_KEYS,
        "host",
        f"{HAS_TEXT} AS readable",
        "prediction",
        *extra_cols,
    ]
    return transform_latest_responses(
        responses_df,
        lambda df: detector.classify(with_text(df)).selectExpr(select_exprs),
    )
