"""Jobs that score the pages in a response log without making network requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.models.detector import Detector
from nudgescan.models.selection import select_best_model
from nudgescan.models.tabular import DetectorPair
from nudgescan.operators.corpus import clean_corpus
from nudgescan.operators.pages import deduplicate_response_rows, with_text
from nudgescan.operators.splits import TEST_FILTER, split_by_key
from nudgescan.operators.verdicts import analyze_texts
from nudgescan.reports.pages import page_sentiments
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.tables import LABELED_TEXTS, PAGE_RESPONSES
from nudgescan.storage.merged import MergedTable
from nudgescan.storage.results import replace_table
from nudgescan.streaming.runner import run_stream

_VERDICT_SCHEMA = (
    "url string, response_id bigint, fetched_at timestamp, first_fetched_at timestamp, "
    "prediction boolean, error string"
)


def rescore_archive(
    spark: SparkSession, annotations: str, responses: str, models: str, output: str
) -> DataFrame:
    """Rescore every response with the saved classifier that performs best on held-out annotations.

    ``models`` is a directory of detector tables. Writes a versioned table to ``output``.
    """
    detectors = DetectorPair.load(spark, models)
    corpus_df = clean_corpus(LABELED_TEXTS.read(spark, annotations, spread=True))
    best = detectors.named(
        select_best_model(detectors.scored(split_by_key(corpus_df).filter(TEST_FILTER)))
    )
    verdicts_df = analyze_texts(
        with_text(PAGE_RESPONSES.read(spark, responses, spread=True)), best
    )
    model_col = F.lit(best.name).alias("model")
    return replace_table(
        deduplicate_response_rows(verdicts_df, "url", model_col, "prediction", "error"),
        output,
    )


def label_archive(
    spark: SparkSession, responses: str, output: str, sentiment_model: SentimentModel
) -> DataFrame:
    """Label every readable page Positive or Negative. Writes a versioned table to ``output``."""
    responses_df = PAGE_RESPONSES.read(spark, responses, spread=True)
    return replace_table(page_sentiments(responses_df, sentiment_model), output)


def refresh_verdicts(
    spark: SparkSession,
    responses: str,
    output: str,
    detector: Detector,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally upsert the latest verdict for each URL from the response log.

    A checkpoint alongside the table tracks processed files. New files are scored and merged in
    size-limited micro-batches, regardless of their timestamps or arrival order.
    Input files must be immutable once they have landed.
    """
    table = verdict_table(spark, output)
    updates_df = build_verdict_updates(
        PAGE_RESPONSES.stream(spark, responses, spread=True), detector
    )
    run_stream(
        spark, updates_df.writeStream.foreachBatch(table.merge), output, poll_seconds
    )
    return table.read()


def verdict_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of verdicts for each URL's latest response, regardless of arrival order."""
    return MergedTable(spark, path, _VERDICT_SCHEMA, _get_latest_verdicts)


def build_verdict_updates(responses: DataFrame, detector: Detector) -> DataFrame:
    """Score responses and return the rows to upsert into the verdict table."""
    return analyze_texts(with_text(responses), detector).selectExpr(
        "url",
        "response_id",
        "fetched_at",
        "fetched_at AS first_fetched_at",
        "prediction",
        "error",
    )


def _get_latest_verdicts(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("url")
        .agg(
            F.max(F.struct("fetched_at", "response_id", "prediction", "error")).alias(
                "latest"
            ),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select(
            "url",
            "latest.response_id",
            "latest.fetched_at",
            "first_fetched_at",
            "latest.prediction",
            "latest.error",
        )
    )
