"""Sentiment model loading with automatic format detection."""

from pyspark.sql import SparkSession

from nudgescan.sentiment.model import SentimentModel
from nudgescan.sentiment.pieces import MAX_PIECES, build_wordpiece_model
from nudgescan.sentiment.transformer import (
    MAX_FILE_BYTES,
    MODEL_FILE,
    read_model_files,
    build_transformer_model,
)
from nudgescan.sources.tables import SENTIMENT_MODEL_FILES, SUBWORD_PIECES
from nudgescan.storage.files import exists, join_path


def load_sentiment_model(
    spark: SparkSession,
    path: str,
    max_file_bytes: int = MAX_FILE_BYTES,
    max_pieces: int = MAX_PIECES,
) -> SentimentModel:
    """Load an ONNX transformer (directory or table of files) or a WordPiece model (subword table).

    Each task receives the full model, so models that exceed the size limits are rejected.
    """
    if exists(spark, join_path(path, MODEL_FILE)):
        return build_transformer_model(read_model_files(spark, path), max_file_bytes)
    if "file_name" in spark.read.parquet(path).columns:
        return build_transformer_model(
            SENTIMENT_MODEL_FILES.read(spark, path), max_file_bytes
        )
    return build_wordpiece_model(SUBWORD_PIECES.read(spark, path), max_pieces)
