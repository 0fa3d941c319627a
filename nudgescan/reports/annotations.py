"""Reports that evaluate keywords, features and detectors against a cleaned, annotated corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.expressions import create_constant_df, with_column_no_pushdown
from nudgescan.functions.keywords import (
    BUILT_IN_ENTRIES,
    BUILT_IN_KEYWORDS,
    ENTRY_SCHEMA,
    keyword_score,
    matched_entries,
    occurs_as_word,
)
from nudgescan.functions.labels import NO_CATEGORY, normalize_category
from nudgescan.functions.text import extract_ngrams
from nudgescan.models.tabular import DetectorPair, LinearDetector
from nudgescan.operators.corpus import filter_categorized
from nudgescan.operators.features import (
    KEYWORD_SCORES,
    SCALAR_FEATURES,
    add_text_features,
)
from nudgescan.operators.metrics import fill_missing_keys
from nudgescan.operators.skew import top_n_per_group

MISCLASSIFICATIONS_PER_TYPE = 100
SUGGESTIONS_PER_CATEGORY = 50
MAX_PHRASE_TOKENS = 3
# Thresholds for suggesting a term: matching rows in its category, and their ratio to matching
# rows in all other categories.
MIN_HIT_ROWS = 2
MIN_HIT_RATIO = 3


def keyword_hit_rates(corpus_df: DataFrame) -> DataFrame:
    """Count matching rows per built-in keyword: total, whole-word and positively labeled."""
    lower_text = F.col("lowered")
    hits_df = (
        corpus_df.select("label_index", F.lower("text").alias("lowered"))
        .select("*", F.inline(matched_entries(lower_text)))
        .groupBy("list_name", "keyword")
        .agg(
            F.count("*").alias("hit_rows"),
            F.count_if(occurs_as_word(lower_text, F.col("keyword"))).alias(
                "whole_word_rows"
            ),
            F.count_if(F.col("label_index") > 0).alias("positive_rows"),
        )
    )
    keywords_df = create_constant_df(
        corpus_df.sparkSession, BUILT_IN_ENTRIES, ENTRY_SCHEMA
    )
    positive_share = F.try_divide("positive_rows", "hit_rows")
    return fill_missing_keys(keywords_df, hits_df).withColumn(
        "positive_share", positive_share
    )


def feature_profile(corpus_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each scalar feature, grouped by label."""
    return (
        add_text_features(corpus_df)
        .selectExpr(
            "label_index", *(f"double({name}) AS {name}" for name in SCALAR_FEATURES)
        )
        .unpivot("label_index", list(SCALAR_FEATURES), "feature", "value")
        .groupBy("label_index", "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value") != 0).alias("nonzero_rows"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def category_detection(corpus_df: DataFrame, detectors: DetectorPair) -> DataFrame:
    """Compute detection rates per annotated category for keyword matching and each classifier."""
    category = F.coalesce(normalize_category(F.col("category")), F.lit("unknown"))
    return (
        detectors.with_flags(corpus_df)
        .groupBy(category.alias("category"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg((F.greatest(*KEYWORD_SCORES) > 0).cast("int")).alias("keyword_share"),
            F.avg(F.col("linear_flags").cast("int")).alias("linear_share"),
            F.avg(F.col("forest_flags").cast("int")).alias("forest_share"),
        )
    )


def top_misclassifications(
    corpus_df: DataFrame,
    detector: LinearDetector,
    top_n: int = MISCLASSIFICATIONS_PER_TYPE,
) -> DataFrame:
    """Return the false positives and false negatives with the largest absolute margins."""
    misclassified_df = (
        detector.classify(corpus_df)
        .filter("prediction != (label_index > 0)")
        .withColumn(
            "mistake", F.expr("if(prediction, 'false_positive', 'false_negative')")
        )
    )
    order_by = [F.abs("margin").desc(), F.col("text_id")]
    return top_n_per_group(misclassified_df, "mistake", order_by, top_n).select(
        "text_id", "mistake", "place", "text", "label_index", "margin"
    )


def keyword_suggestions(
    corpus_df: DataFrame, top_n: int = SUGGESTIONS_PER_CATEGORY
) -> DataFrame:
    """Suggest new keywords: the most frequent discriminative terms per dark pattern category.

    A term is a token or a short n-gram; terms matching a built-in keyword are excluded.
    ``hit_rows`` counts the category's rows that contain the term, and ``other_rows`` counts those
    in all other categories, including the non-manipulative one.
    """
    ngram_sizes = range(1, MAX_PHRASE_TOKENS + 1)
    terms = F.array_distinct(
        F.concat(*(extract_ngrams(F.col("lowered"), n) for n in ngram_sizes))
    )
    hit_rows = F.col("hit_rows")
    other_rows = F.col("other_rows")
    candidates_df = (
        filter_categorized(corpus_df)
        .select("category", F.lower("text").alias("lowered"))
        .select("category", F.explode(terms).alias("term"))
        .groupBy("term", "category")
        .agg(F.count("*").alias("hit_rows"))
        .withColumn(
            "other_rows", F.sum(hit_rows).over(Window.partitionBy("term")) - hit_rows
        )
        .filter((hit_rows >= MIN_HIT_ROWS) & (hit_rows >= MIN_HIT_RATIO * other_rows))
        .filter(F.col("category") != NO_CATEGORY)
    )
    scored_df = with_column_no_pushdown(
        candidates_df, "known", keyword_score(F.col("term"), BUILT_IN_KEYWORDS)
    )
    top_terms_df = top_n_per_group(
        scored_df.filter("known = 0"),
        "category",
        [hit_rows.desc(), F.col("term")],
        top_n,
    )
    return top_terms_df.select("category", "place", "term", "hit_rows", "other_rows")
