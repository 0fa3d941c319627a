"""Shared loaders for query inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.operators.corpus import clean_corpus
from nudgescan.sentiment.model import SentimentModel
from nudgescan.sentiment.pieces import build_wordpiece_model
from nudgescan.sources.annotation_files import write_annotation_files
from nudgescan.sources.http_client import FetchSettings
from nudgescan.sources.tables import (
    CORPUS_LINES,
    LABELED_TEXTS,
    PAGE_RESPONSES,
    SUBWORD_PIECES,
)
from nudgescan.storage.files import join_path
from nudgescan.storage.scratch import create_scratch_folder

# HTTP limits that the predefined queries use when fetching from a data directory's endpoints.
ENDPOINT_FETCH_SETTINGS = FetchSettings(
    timeout_seconds=10, max_body_bytes=2**20, tries=3
)


def annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all annotated snippets without cleaning them."""
    return LABELED_TEXTS.load(spark, data_dir, spread=True)


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snippets with non-null text, regardless of label."""
    return annotations(spark, data_dir).select("text_id", "text").dropna(subset="text")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snippets with non-null text and a valid label."""
    return clean_corpus(annotations(spark, data_dir))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the response log, partitioned for parallel page processing."""
    return PAGE_RESPONSES.load(spark, data_dir, spread=True)


def sentiment_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Build the sentiment model from the subword pieces table."""
    return build_wordpiece_model(SUBWORD_PIECES.load(spark, data_dir))


def corpus_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the corpus lines as annotation files in a scratch directory and return its path."""
    corpus_dir = join_path(create_scratch_folder(spark, "corpus"), "files")
    write_annotation_files(CORPUS_LINES.load(spark, data_dir), corpus_dir)
    return corpus_dir
