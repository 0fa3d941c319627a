"""Page analysis results: a prediction and sentiment label, or an error if there is no text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.models.detector import Detector
from nudgescan.operators.pages import HAS_TEXT
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sources.recorded_web import RecordedWeb

# Error reported for any request whose page yields no text, regardless of the cause.
FETCH_ERROR_MESSAGE = "Failed to retrieve data"
RESULT_COLUMNS = ("prediction", "sentiment", "error")


def analyze_texts(
    pages: DataFrame, detector: Detector, sentiment_model: SentimentModel | None = None
) -> DataFrame:
    """Replace ``text`` with ``RESULT_COLUMNS``. Operates row by row, so it supports streaming.

    Null or empty text is a failure. Without a sentiment model, other rows have a null sentiment.
    """
    passthrough_cols = [column for column in pages.columns if column != "text"]
    if sentiment_model is None:
        labeled = pages.withColumn("sentiment", F.lit(None).cast("string"))
    else:
        labeled = sentiment_model.label(pages)
    prediction = F.when(F.expr(HAS_TEXT), F.col("prediction"))
    results = detector.classify(labeled).select(
        *passthrough_cols, prediction.alias("prediction"), "sentiment"
    )
    return mark_failures(results)


def analyze_request_pages(
    requests: DataFrame,
    web: RecordedWeb,
    detector: Detector,
    sentiment_model: SentimentModel | None = None,
) -> DataFrame:
    """Add ``RESULT_COLUMNS`` to distinct rows with a ``url``, analyzing each page once."""
    results = web.read(
        requests, lambda pages: analyze_texts(pages, detector, sentiment_model)
    )
    return mark_failures(results)


def mark_failures(results: DataFrame) -> DataFrame:
    """Set ``error`` and an empty ``sentiment`` on rows with a null ``prediction``."""
    is_failed = F.col("prediction").isNull()
    return results.withColumns(
        {
            "sentiment": F.when(is_failed, "").otherwise(F.col("sentiment")),
            "error": F.when(is_failed, FETCH_ERROR_MESSAGE),
        }
    )
