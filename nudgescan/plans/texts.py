"""Queries that featurize or score each text independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.keywords import (
    BUILT_IN_LISTS,
    SOCIAL_PROOF_EXTENDED,
    keyword_score,
    matched_keywords,
)
from nudgescan.models.tabular import ForestDetector, LinearDetector
from nudgescan.operators.features import TEXT_FEATURES, add_text_features
from nudgescan.plans import inputs
from nudgescan.sources.tables import DOCUMENTS


def clean_and_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text and split it into the tokens used to build the vocabulary."""
    featurized = add_text_features(inputs.annotations(spark, data_dir))
    return featurized.select("text_id", "text_cleaned", "words_array")


def urgency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the urgency score and matched keywords for each text."""
    return _score_by_keyword_list(spark, data_dir, "urgency").select(
        "text_id", "urgency_score", "matched"
    )


def scarcity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scarcity score and matched keywords for each text."""
    return _score_by_keyword_list(spark, data_dir, "scarcity").select(
        "text_id", "scarcity_score", "matched"
    )


def social_proof_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for social proof using the standard and extended keyword lists."""
    extended_score = keyword_score(F.col("lowered"), SOCIAL_PROOF_EXTENDED)
    return _score_by_keyword_list(spark, data_dir, "social_proof").select(
        "text_id",
        "social_proof_score",
        extended_score.alias("extended_score"),
        "matched",
    )


def length_and_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count and uppercase ratio of each document."""
    featurized = add_text_features(DOCUMENTS.load(spark, data_dir, spread=True))
    return featurized.select("doc_id", "text_length", "caps_ratio")


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven features used in training and scoring for each text."""
    return add_text_features(inputs.annotations(spark, data_dir)).select(
        "text_id", *TEXT_FEATURES
    )


def classify_text_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text with the saved linear model."""
    classified = LinearDetector.load(spark, data_dir).classify(
        inputs.texts(spark, data_dir)
    )
    return classified.select("text_id", "margin", "probability", "prediction")


def classify_text_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text with the saved random forest."""
    classified = ForestDetector.load(spark, data_dir).classify(
        inputs.texts(spark, data_dir)
    )
    return classified.select("text_id", "probability", "prediction")


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as subword token IDs for the sentiment model."""
    encoded = inputs.sentiment_model(spark, data_dir).encode(
        inputs.texts(spark, data_dir)
    )
    return encoded.select("text_id", "input_ids", "attention_mask", "truncated")


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each text Positive or Negative and include both class logits."""
    labeled = inputs.sentiment_model(spark, data_dir).label(
        inputs.texts(spark, data_dir)
    )
    return labeled.select("text_id", "negative_logit", "positive_logit", "sentiment")


def _score_by_keyword_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame:
    keywords = BUILT_IN_LISTS[list_name]
    lowercase_text = F.col("lowered")
    return (
        inputs.annotations(spark, data_dir)
        .withColumn("lowered", F.lower("text"))
        .withColumn(f"{list_name}_score", keyword_score(lowercase_text, keywords))
        .withColumn("matched", matched_keywords(lowercase_text, keywords))
    )
