"""Queries that read, clean, split and vectorize the annotated corpus."""

from pyspark.sql import DataFrame, SparkSession

from nudgescan.jobs.corpus import audit_corpus, preprocess_corpus
from nudgescan.models.vocabulary import Vocabulary
from nudgescan.operators.corpus import clean_corpus
from nudgescan.operators.features import add_text_features
from nudgescan.operators.splits import (
    TEST_FILTER,
    TRAIN_FILTER,
    split_at_random,
    split_by_key,
)
from nudgescan.plans import inputs
from nudgescan.sources.annotation_files import FIELDS, read_annotations
from nudgescan.sources.tables import LABELED_TEXTS
from nudgescan.storage.scratch import create_scratch_folder
from nudgescan.streaming.vocabulary import follow_vocabulary


def read_labeled_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotation files as typed records, including malformed lines."""
    return read_annotations(spark, inputs.corpus_folder(spark, data_dir))


def audit_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected records in each annotation file."""
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    return audit_corpus(
        spark, inputs.corpus_folder(spark, data_dir), quarantine_dir, FIELDS
    )


def preprocess_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the annotation files with their text features."""
    output_dir = create_scratch_folder(spark, "prepared")
    return preprocess_corpus(
        spark, inputs.corpus_folder(spark, data_dir), output_dir, FIELDS
    )


def clean_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotated snippets with non-null text and an integer label."""
    return clean_corpus(LABELED_TEXTS.load(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the cleaned corpus into 80% training and 20% test rows."""
    split = split_at_random(clean_labeled_corpus(spark, data_dir))
    return split.select("text_id", "label_index", "side")


def split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned corpus 80/20, keeping identical texts in the same split."""
    split = split_by_key(clean_labeled_corpus(spark, data_dir))
    return split.select("text_id", "label_index", "bucket", "side")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent terms that occur in at least two annotated texts."""
    vocabulary = Vocabulary.fit(_load_featurized_corpus(spark, data_dir))
    return vocabulary.to_frame(spark).select(
        "term", "term_no", "total_count", "row_count"
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    vocabulary = Vocabulary.fit(_load_featurized_corpus(spark, data_dir))
    return vocabulary.to_frame(spark).select("term", "row_count", "corpus_rows", "idf")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each annotated text."""
    corpus = _load_featurized_corpus(spark, data_dir)
    weights = Vocabulary.fit(corpus).term_weights(corpus)
    return weights.select("text_id", "term", "term_no", "term_count")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each annotated text."""
    corpus = _load_featurized_corpus(spark, data_dir)
    return (
        Vocabulary.fit(corpus).term_weights(corpus).select("text_id", "term", "weight")
    )


def held_out_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set TF-IDF weights using a vocabulary fitted only on the training set."""
    corpus = split_by_key(_load_featurized_corpus(spark, data_dir))
    weights = Vocabulary.fit(corpus.filter(TRAIN_FILTER)).term_weights(
        corpus.filter(TEST_FILTER)
    )
    return weights.select("text_id", "term", "term_no", "weight")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero feature matrix entries: TF-IDF weights, then the five scalar features."""
    corpus = _load_featurized_corpus(spark, data_dir)
    values = Vocabulary.fit(corpus).feature_values(corpus)
    return values.select("text_id", "feature_no", "feature", "feature_value", "width")


def stream_corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the vocabulary and IDF from a stream of annotation files."""
    output_dir = create_scratch_folder(spark, "term-counts")
    return follow_vocabulary(
        spark, inputs.corpus_folder(spark, data_dir), output_dir, FIELDS
    )


def _load_featurized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_text_features(inputs.corpus(spark, data_dir))
