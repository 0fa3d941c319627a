"""Service-wide monitoring reports on traffic and model drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.dates import utc_date, utc_week
from nudgescan.functions.expressions import constant_array
from nudgescan.functions.urls import OK_STATUS
from nudgescan.models.detector import Detector
from nudgescan.models.tabular import FeatureTable, LinearDetector
from nudgescan.operators.features import (
    KEYWORD_SCORES,
    SCALAR_FEATURES,
    add_text_features,
)
from nudgescan.operators.pages import (
    deduplicate_response_rows,
    deduplicate_by_response_id,
    extract_readable_pages,
)
from nudgescan.sentiment.model import SentimentModel
from nudgescan.storage.scratch import reliable_checkpoint

# Keyword scores are compared using bins 0 to 4 and "5 or more".
DRIFT_BINS = 6
# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
FREQUENT_TERM_SHARE = 0.0015


def daily_request_counts(results_df: DataFrame) -> DataFrame:
    """Count processed requests by UTC request date."""
    return (
        results_df.groupBy(utc_date(F.col("requested_at")).alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("url").alias("urls"),
            F.count("error").alias("failed"),
            F.count_if("prediction").alias("flagged"),
            F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        )
        .withColumn("flagged_share", F.expr("try_divide(flagged, requests - failed)"))
    )


def count_by_prediction_and_sentiment(
    responses_df: DataFrame, detector: Detector, sentiment_model: SentimentModel
) -> DataFrame:
    """Count readable pages by prediction and sentiment label."""
    pages_df = detector.classify(
        sentiment_model.label(extract_readable_pages(responses_df))
    )
    prediction_total = F.sum("readable").over(Window.partitionBy("prediction"))
    return (
        deduplicate_response_rows(
            pages_df, "host", "prediction", "sentiment", "truncated"
        )
        .groupBy("prediction", "sentiment")
        .agg(
            F.count("*").alias("readable"),
            F.count_distinct("host").alias("hosts"),
            F.count_if("truncated").alias("truncated_pages"),
        )
        .withColumn("share", F.col("readable") / prediction_total)
    )


def keyword_drift(responses_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Compute each keyword score's weekly population stability index (PSI) against the corpus."""
    pages_df = deduplicate_response_rows(
        add_text_features(extract_readable_pages(responses_df)),
        utc_week(F.col("fetched_at")).alias("week_start"),
        *KEYWORD_SCORES,
    )
    weekly_df = (
        pages_df.unpivot("week_start", list(KEYWORD_SCORES), "feature", "score")
        .groupBy("week_start", "feature")
        .agg(
            F.count("*").alias("readable"),
            F.avg("score").alias("mean_score"),
            _smoothed_bin_shares().alias("shares"),
        )
    )
    baseline_df = (
        add_text_features(corpus_df)
        .unpivot([], list(KEYWORD_SCORES), "feature", "score")
        .groupBy("feature")
        .agg(_smoothed_bin_shares().alias("expected"))
    )
    expected_shares = F.coalesce(
        "expected", F.array_repeat(F.lit(1 / DRIFT_BINS), DRIFT_BINS)
    )
    psi_per_bin = F.zip_with(
        "shares", expected_shares, lambda p, q: (p - q) * F.ln(p / q)
    )
    # Broadcast the baseline, which has only one row per keyword list.
    return weekly_df.join(F.broadcast(baseline_df), "feature", "left").select(
        "week_start",
        "feature",
        "readable",
        "mean_score",
        F.aggregate(psi_per_bin, F.lit(0.0), lambda acc, x: acc + x).alias("drift"),
    )


def approx_crawl_coverage(responses_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of hosts and URLs fetched with status 200.

    Only one HyperLogLog sketch per day and task is shuffled. Cumulative counts come from a running
    union of the daily sketches.
    """
    daily_sketches_df = (
        responses_df.filter(F.col("status") == OK_STATUS)
        .groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("host"), SKETCH_PRECISION).alias("host_sketch"),
            F.hll_sketch_agg(F.xxhash64("url"), SKETCH_PRECISION).alias("url_sketch"),
        )
    )
    cumulative_window = Window.orderBy("fetch_date")
    return daily_sketches_df.select(
        "fetch_date",
        F.hll_sketch_estimate("host_sketch").alias("hosts"),
        F.hll_sketch_estimate("url_sketch").alias("urls"),
        F.hll_sketch_estimate(
            F.hll_union_agg("host_sketch").over(cumulative_window)
        ).alias("hosts_to_date"),
        F.hll_sketch_estimate(
            F.hll_union_agg("url_sketch").over(cumulative_window)
        ).alias("urls_to_date"),
    )


def feature_percentiles(responses_df: DataFrame, detector: LinearDetector) -> DataFrame:
    """Estimate percentiles 1-99 of each scalar feature and the margin, within 0.1% rank error."""
    feature_cols = [*SCALAR_FEATURES, "margin"]
    pages_df = deduplicate_response_rows(
        detector.classify(extract_readable_pages(responses_df)),
        *(F.expr(f"double({name}) AS {name}") for name in feature_cols),
    )
    probabilities = constant_array(
        [percent / 100 for percent in range(1, 100)], "double"
    )
    percentiles = F.percentile_approx("value", probabilities, accuracy=1000)
    return (
        pages_df.unpivot([], feature_cols, "feature", "value")
        .groupBy("feature")
        .agg(F.count("*").alias("readable"), percentiles.alias("values"))
        .select("*", F.posexplode("values").alias("position", "quantile_value"))
        .selectExpr(
            "feature", "position + 1 AS percent_point", "readable", "quantile_value"
        )
    )


def frequent_unknown_terms(
    responses_df: DataFrame,
    feature_table: FeatureTable,
    min_share: float = FREQUENT_TERM_SHARE,
) -> DataFrame:
    """Return out-of-vocabulary (OOV) terms that make up at least ``min_share`` of all OOV tokens.

    Partial aggregation reduces each task's output to one row per term, so exact counts are cheap.
    """
    pages_df = feature_table.with_unknown_words(extract_readable_pages(responses_df))
    term_counts_df = reliable_checkpoint(
        deduplicate_by_response_id(
            pages_df, F.array_join("unknown_words", " ").alias("words")
        )
        .select(F.explode(F.split("words", " ")).alias("term"))
        .filter("term != ''")
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )
    oov_token_count = term_counts_df.agg(F.sum("occurrences")).first()[0] or 0
    return term_counts_df.filter(
        F.col("occurrences") >= min_share * oov_token_count
    ).withColumn("unknown_tokens", F.lit(oov_token_count).cast("bigint"))


def _smoothed_bin_shares() -> Column:
    """Aggregate ``score`` into bin proportions, with add-one smoothing to avoid zeros."""
    score_bin = F.least("score", F.lit(DRIFT_BINS - 1))
    bin_counts = F.array(
        *(F.count_if(score_bin == bin_index) for bin_index in range(DRIFT_BINS))
    )
    return F.transform(
        bin_counts, lambda count: (count + 1) / (F.count("*") + DRIFT_BINS)
    )
