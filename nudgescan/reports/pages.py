"""Page-level detection reports and prediction explanations for a response log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.concurrency import balanced_task_count
from nudgescan.functions.keywords import matched_entries, count_occurrences
from nudgescan.functions.labels import NO_CATEGORY
from nudgescan.models.categories import CategoryModel
from nudgescan.models.detector import Detector
from nudgescan.models.tabular import LinearDetector
from nudgescan.operators.pages import (
    RESPONSE_KEYS,
    deduplicate_response_rows,
    explode_passages,
    extract_readable_pages,
    with_passages,
)
from nudgescan.operators.skew import changed_rows
from nudgescan.operators.verdicts import FETCH_ERROR_MESSAGE
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.recorded_web import RecordedWeb

FEATURES_PER_PAGE = 5


def keywords_on_pages(responses_df: DataFrame) -> DataFrame:
    """Return the count and first position (1-based) of each built-in keyword found on each page."""
    lower_text = F.col("lowered")
    keyword = F.col("keyword")
    hits_df = (
        extract_readable_pages(responses_df)
        .select("response_id", F.lower("text").alias("lowered"))
        .select("*", F.inline(matched_entries(lower_text)))
    )
    return deduplicate_response_rows(
        hits_df,
        "list_name",
        "keyword",
        count_occurrences(lower_text, keyword).alias("occurrences"),
        F.position(keyword, lower_text).alias("first_at"),
    )


def flagged_passages(responses_df: DataFrame, detector: Detector) -> DataFrame:
    """Score each passage independently, like an annotated snippet, and return the flagged ones."""
    flagged_df = detector.classify(explode_passages(responses_df)).filter("prediction")
    return deduplicate_response_rows(
        flagged_df, "passage_no", F.col("text").alias("passage"), "probability"
    )


def explain_predictions(
    responses_df: DataFrame, detector: LinearDetector, top_n: int = FEATURES_PER_PAGE
) -> DataFrame:
    """Return the features that increase the margin most for each flagged page."""
    top_contributions = F.posexplode(detector.top_contributions(top_n)).alias(
        "position", "reason"
    )
    contributions_df = (
        detector.classify(extract_readable_pages(responses_df))
        .filter("prediction")
        .select("response_id", top_contributions)
    )
    return deduplicate_response_rows(
        contributions_df,
        (F.col("position") + 1).alias("place"),
        "reason.feature",
        "reason.feature_value",
        "reason.contribution",
    )


def prediction_changes(responses_df: DataFrame, detector: Detector) -> DataFrame:
    """Return readable fetches whose prediction differs from the URL's previous readable fetch."""
    predictions_df = deduplicate_response_rows(
        detector.classify(extract_readable_pages(responses_df)),
        "url",
        "fetched_at",
        "prediction",
    )
    return changed_rows(
        predictions_df, "url", ["fetched_at", "response_id"], "prediction"
    ).selectExpr(
        *predictions_df.columns,
        "previous.response_id AS previous_response_id",
        "previous.fetched_at AS previous_fetched_at",
    )


def page_sentiments(
    responses_df: DataFrame, sentiment_model: SentimentModel
) -> DataFrame:
    """Return the sentiment logits, label and truncation flag for each readable page.

    Pages are deduplicated before inference. Running a transformer costs far more than shuffling
    the text, and its logits vary slightly with batch composition, so duplicates would no longer be
    identical. The partition count is fixed because size-based coalescing would produce a few
    long-running tasks and leave cores idle.
    """
    pages_df = (
        extract_readable_pages(responses_df)
        .select("response_id", "url", "text")
        .repartition(balanced_task_count(responses_df.sparkSession), "response_id")
        .dropDuplicates(["response_id"])
    )
    return sentiment_model.label(pages_df).select(
        "response_id",
        "url",
        "negative_logit",
        "positive_logit",
        "sentiment",
        "truncated",
    )


def page_patterns(
    urls_df: DataFrame, web: RecordedWeb, detector: Detector, categories: CategoryModel
) -> DataFrame:
    """Return the flagged passage count and first example per distinct ``url`` and category.

    Each row has either the page-level ``score`` or an ``error``. A URL with no flagged passages
    gets a single row with category 'none'.
    """
    pages_df = web.digest(urls_df, partial(_find_patterns, detector, categories))
    return pages_df.select("url", "score", F.inline_outer("patterns")).select(
        "url",
        F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"),
        F.coalesce("passages", F.lit(0)).cast("int").alias("passages"),
        "example",
        "score",
        F.when(F.col("score").isNull(), FETCH_ERROR_MESSAGE).alias("error"),
    )


def _find_patterns(
    detector: Detector, categories: CategoryModel, pages: DataFrame
) -> DataFrame:
    # Score the full page as passage 0, then null out its text before category classification.
    is_page_row = F.col("passage_no") == 0
    exploded_texts = F.posexplode(
        F.array_prepend("passages", F.array_join("passages", " "))
    )
    texts_df = with_passages(pages).select(
        *RESPONSE_KEYS, exploded_texts.alias("passage_no", "text")
    )
    scored_df = detector.classify(texts_df).filter(is_page_row | F.col("prediction"))
    page_score = F.when(
        is_page_row & (F.col("text") != ""), F.col("probability")
    ).alias("score")
    passage_text = F.when(~is_page_row, F.col("text")).alias("text")
    categorized_df = categories.classify(
        scored_df.select(*RESPONSE_KEYS, "passage_no", page_score, passage_text)
    )
    pattern = F.when(
        F.col("category").isNotNull(), F.struct("category", "passages", "example")
    )
    return (
        categorized_df.repartition("response_id")
        .dropDuplicates(["response_id", "passage_no"])
        .groupBy(
            *RESPONSE_KEYS,
            F.when(~is_page_row, F.col("predicted_category")).alias("category"),
        )
        .agg(
            F.max("score").alias("score"),
            F.count("*").alias("passages"),
            F.min_by("text", "passage_no").alias("example"),
        )
        .groupBy(*RESPONSE_KEYS)
        .agg(F.max("score").alias("score"), F.collect_list(pattern).alias("patterns"))
    )
