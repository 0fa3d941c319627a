"""Text feature extraction shared by training and scoring."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.keywords import BUILT_IN_LISTS, keyword_score
from nudgescan.functions.text import caps_ratio, clean_text, tokenize, word_count

KEYWORD_SCORES = tuple(f"{name}_score" for name in BUILT_IN_LISTS)
# These follow the term features in the feature vector, in this order.
SCALAR_FEATURES = (*KEYWORD_SCORES, "text_length", "caps_ratio")
TEXT_FEATURES = ("text_cleaned", *SCALAR_FEATURES, "words_array")

_LOWERED = "_lowered"


def add_text_features(
    df: DataFrame, keyword_lists: Mapping[str, Sequence[str]] = BUILT_IN_LISTS
) -> DataFrame:
    """Add the ``TEXT_FEATURES`` columns, derived from ``text``.

    All features are built-in expressions, so column pruning skips any that are unused.
    """
    hashable_lists = tuple(
        (name, tuple(keywords)) for name, keywords in keyword_lists.items()
    )
    features = _feature_expressions(df.sparkSession, hashable_lists)
    return df.withColumn(_LOWERED, F.lower("text")).withColumns(features).drop(_LOWERED)


@lru_cache(maxsize=8)
def _feature_expressions(
    spark: SparkSession, keyword_lists: tuple[tuple[str, tuple[str, ...]], ...]
) -> dict[str, Column]:
    """Build the feature expressions, cached per session as this takes about 1,000 JVM calls."""
    text, lower_text = F.col("text"), F.col(_LOWERED)
    return {
        "text_cleaned": clean_text(lower_text),
        **{
            f"{name}_score": keyword_score(lower_text, keywords)
            for name, keywords in keyword_lists
        },
        "text_length": word_count(text),
        "caps_ratio": caps_ratio(text),
        "words_array": tokenize(lower_text),
    }
