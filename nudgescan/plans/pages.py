"""Queries that parse and score fetched pages and explain their predictions."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.jobs.archive import label_archive, refresh_verdicts, rescore_archive
from nudgescan.models.tabular import ForestDetector, LinearDetector
from nudgescan.operators.custom_keywords import score_keyword_lists
from nudgescan.operators.features import SCALAR_FEATURES, add_text_features
from nudgescan.operators.pages import (
    decode_pages,
    deduplicate_by_response_id,
    extract_readable_pages,
    with_html_text,
    with_text,
)
from nudgescan.operators.verdicts import analyze_texts
from nudgescan.plans import inputs
from nudgescan.reports import pages
from nudgescan.sentiment.transformer import build_transformer_model
from nudgescan.sources.tables import (
    KEYWORD_LISTS,
    LABELED_TEXTS,
    PAGE_RESPONSES,
    PAGES,
    SENTIMENT_MODEL_FILES,
)
from nudgescan.storage.scratch import create_scratch_folder
from nudgescan.streaming.responses import follow_responses


def decode_page_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response body to Unicode and report the encoding used."""
    decoded = decode_pages(inputs.responses(spark, data_dir))
    return deduplicate_by_response_id(decoded, "encoding", "html")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text, stripping markup and scripts; null for failed fetches."""
    return deduplicate_by_response_id(
        with_text(inputs.responses(spark, data_dir)), "text"
    )


def page_wording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword scores, length and uppercase ratio per stored HTML page, without a model."""
    texts = with_html_text(PAGES.load(spark, data_dir, spread=True))
    return add_text_features(texts).select("page_id", "url", *SCALAR_FEATURES)


def analyze_stored_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored HTML page with the saved linear model and label its sentiment."""
    return analyze_texts(
        with_html_text(PAGES.load(spark, data_dir, spread=True)),
        LinearDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )


def custom_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each readable page against the user-defined keyword lists."""
    readable_pages = extract_readable_pages(inputs.responses(spark, data_dir))
    return score_keyword_lists(
        readable_pages, "response_id", KEYWORD_LISTS.load(spark, data_dir)
    )


def page_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and positions of built-in keywords on each page."""
    return pages.keywords_on_pages(inputs.responses(spark, data_dir))


def flag_page_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages flagged as manipulative on each page."""
    detector = LinearDetector.load(spark, data_dir)
    return pages.flagged_passages(inputs.responses(spark, data_dir), detector)


def explain_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features that increase each flagged page's score the most."""
    detector = LinearDetector.load(spark, data_dir)
    return pages.explain_predictions(inputs.responses(spark, data_dir), detector)


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches at which a page's prediction changed to or from manipulative."""
    detector = LinearDetector.load(spark, data_dir)
    return pages.prediction_changes(inputs.responses(spark, data_dir), detector)


def rescore_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full archive with the saved classifier that performs best on held-out rows."""
    return rescore_archive(
        spark,
        annotations=LABELED_TEXTS.path(data_dir),
        responses=PAGE_RESPONSES.path(data_dir),
        models=data_dir,
        output=create_scratch_folder(spark, "verdicts"),
    )


def refresh_verdict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction for each URL as new response log files arrive."""
    return refresh_verdicts(
        spark,
        PAGE_RESPONSES.path(data_dir),
        create_scratch_folder(spark, "verdicts"),
        LinearDetector.load(spark, data_dir),
    )


def transformer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each readable page with the binary sentiment transformer in the data directory."""
    model = build_transformer_model(SENTIMENT_MODEL_FILES.load(spark, data_dir))
    return label_archive(
        spark,
        PAGE_RESPONSES.path(data_dir),
        create_scratch_folder(spark, "labels"),
        model,
    )


def analyze_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream of responses with the random forest and label their sentiment."""
    return follow_responses(
        spark,
        PAGE_RESPONSES.path(data_dir),
        create_scratch_folder(spark, "results"),
        ForestDetector.load(spark, data_dir),
        inputs.sentiment_model(spark, data_dir),
    )
