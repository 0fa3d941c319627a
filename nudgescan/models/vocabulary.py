"""Vocabulary fitting and TF-IDF feature vectorization."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.functions.expressions import constant_array
from nudgescan.functions.vectors import active_entries
from nudgescan.operators.features import SCALAR_FEATURES
from nudgescan.operators.terms import (
    MIN_DOCUMENT_FREQUENCY,
    VOCABULARY_SIZE,
    rank_terms,
    term_statistics,
)


class EmptyVocabularyError(ValueError):
    """Raised when no term meets the minimum document frequency."""


@dataclass(frozen=True)
class Vocabulary:
    """The output of :func:`rank_terms`, sorted by ``term_no`` and capped at the requested size.

    Methods that process documents expect the text feature columns to be present.
    """

    table: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        size: int = VOCABULARY_SIZE,
        min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    ) -> "Vocabulary":
        """Fit the vocabulary and IDF weights in one pass."""
        return cls.from_statistics(term_statistics(df), size, min_doc_freq)

    @classmethod
    def from_statistics(
        cls,
        statistics: DataFrame,
        size: int = VOCABULARY_SIZE,
        min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    ) -> "Vocabulary":
        """Build a vocabulary from precomputed term statistics."""
        table = rank_terms(statistics, size, min_doc_freq).toArrow()
        if not table.num_rows:
            raise EmptyVocabularyError(
                f"the vocabulary is empty: no term occurs in {min_doc_freq} or more usable texts"
            )
        return cls(table.sort_by("term_no"))

    @property
    def terms(self) -> list[str]:
        """The terms, most frequent first."""
        return self.table["term"].to_pylist()

    @property
    def idf(self) -> list[float]:
        """The IDF weight of each term: ``ln((corpus_rows + 1) / (row_count + 1))``."""
        return self.table["idf"].to_pylist()

    @property
    def corpus_rows(self) -> int:
        """The number of rows that the vocabulary was fitted on."""
        return self.table["corpus_rows"][0].as_py()

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in vector index order."""
        return [*self.terms, *SCALAR_FEATURES]

    def first(self, size: int) -> "Vocabulary":
        """Return the vocabulary truncated to the top ``size`` terms."""
        return Vocabulary(self.table.slice(0, size))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the vocabulary to a Spark DataFrame."""
        return spark.createDataFrame(self.table)

    def vectorizer(self) -> PipelineModel:
        """Build a pipeline that adds ``word_counts``, ``tfidf_features`` and ``features``."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf),
            inputCol="word_counts",
            outputCol="tfidf_features",
        )
        assembler = VectorAssembler(
            inputCols=["tfidf_features", *SCALAR_FEATURES], outputCol="features"
        )
        return PipelineModel(
            [build_count_vectorizer(self.terms), idf_scaler, assembler]
        )

    def term_weights(self, df: DataFrame) -> DataFrame:
        """Return one row for each vocabulary term in each document.

        Adds ``term``, ``term_no``, ``term_count`` and the TF-IDF ``weight``.
        """
        term_index = F.col("entry.place")
        term_count = F.col("entry.value")
        return (
            build_count_vectorizer(self.terms)
            .transform(df)
            .withColumn("entry", F.explode(active_entries(F.col("word_counts"))))
            .select(
                *df.columns,
                constant_array(self.terms, "string")[term_index].alias("term"),
                term_index.alias("term_no"),
                term_count.cast("int").alias("term_count"),
                (term_count * constant_array(self.idf, "double")[term_index]).alias(
                    "weight"
                ),
            )
        )

    def feature_values(self, df: DataFrame) -> DataFrame:
        """Return one row per non-zero feature of each document, with its index, name and value."""
        names = self.feature_names
        return (
            self.vectorizer()
            .transform(df)
            .withColumn("entry", F.explode(active_entries(F.col("features"))))
            .filter("entry.value != 0")
            .select(
                *df.columns,
                F.col("entry.place").alias("feature_no"),
                constant_array(names, "string")[F.col("entry.place")].alias("feature"),
                F.col("entry.value").alias("feature_value"),
                F.lit(len(names)).alias("width"),
            )
        )


def build_count_vectorizer(
    terms: list[str], output_col: str = "word_counts"
) -> CountVectorizerModel:
    """Build a stage that converts ``words_array`` to a count vector over the given terms."""
    # Spark rejects an empty vocabulary, so fall back to a placeholder that matches no token.
    return CountVectorizerModel.from_vocabulary(
        terms or [""], "words_array", output_col
    )
