"""Cleaning and validation of labeled records before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.functions.keywords import BUILT_IN_LISTS
from nudgescan.functions.labels import label_index, normalize_category
from nudgescan.operators.features import add_text_features

MAX_CLASSES = 100
DROP_REASONS = ("no_text", "no_label", "bad_label")


def clean_corpus(records: DataFrame) -> DataFrame:
    """Parse ``label`` into the integer ``label_index``, keep valid rows and drop ``page_id``.

    A row is valid if its text is non-null (empty is allowed) and its label is a decimal number.
    """
    return (
        records.withColumn("label", label_index(F.col("label")))
        .filter("text IS NOT NULL AND label IS NOT NULL")
        .withColumnRenamed("label", "label_index")
        .drop("page_id")
    )


def prepare_corpus(
    records: DataFrame, keyword_lists: Mapping[str, Sequence[str]] = BUILT_IN_LISTS
) -> DataFrame:
    """Clean the corpus and add text features."""
    return add_text_features(clean_corpus(records), keyword_lists)


def filter_valid_labels(corpus: DataFrame) -> DataFrame:
    """Keep rows whose label is in the range the classifiers support (0 to 99)."""
    return corpus.filter(F.col("label_index").between(0, MAX_CLASSES - 1))


def filter_categorized(corpus: DataFrame) -> DataFrame:
    """Trim and lowercase ``category``, and drop rows where it is missing."""
    normalized = corpus.withColumn("category", normalize_category(F.col("category")))
    return normalized.dropna(subset="category")


def with_drop_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first of ``DROP_REASONS`` that applies, or null if the row is valid."""
    reason = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.col("label").isNull(), "no_label")
        .when(label_index(F.col("label")).isNull(), "bad_label")
    )
    return records.withColumn("reason", reason)


def count_by_file(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count the valid records and the dropped records by reason for each file.

    ``other_class`` counts the valid records whose label is neither 0 nor 1.
    """
    reason = F.col("reason")
    is_other_class = reason.isNull() & ~label_index(F.col("label")).isin(0, 1)
    counts = (
        with_drop_reason(records)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(reason == name).alias(name) for name in DROP_REASONS),
            F.count_if(reason.isNull()).alias("kept"),
            F.count_if(is_other_class).alias("other_class"),
        )
    )
    return (
        files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )
