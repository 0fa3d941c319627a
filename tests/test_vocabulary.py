"""Vocabulary, IDF and feature vectors."""

import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizer

from nudgescan.models.vocabulary import EmptyVocabularyError, Vocabulary
from nudgescan.operators.features import add_text_features
from nudgescan.plans import inputs
from tests.helpers import make_text_df


def test_vocabulary_and_feature_vector_match_known_values(spark):
    df = add_text_features(make_text_df(spark, ["a A b", "a c c c c c", "a b", ""]))
    vocabulary = Vocabulary.fit(df)
    assert (vocabulary.terms, vocabulary.corpus_rows) == (["a", "b"], 4)
    assert vocabulary.idf == pytest.approx([math.log(5 / 4), math.log(5 / 3)])
    vector = (
        vocabulary.vectorizer().transform(df).filter("text = 'a A b'").first().features
    )
    tfidf = [2 * math.log(5 / 4), math.log(5 / 3)]
    scalars = [0, 0, 0, 3, 0.2]
    assert vector.toArray() == pytest.approx(tfidf + scalars)


def test_ties_at_size_limit_are_broken_lexicographically(spark):
    df = add_text_features(make_text_df(spark, ["z b 9 a", "a 9 b z z"]))
    for num_partitions in (1, 5):
        assert Vocabulary.fit(df.repartition(num_partitions), size=3).terms == [
            "z",
            "9",
            "a",
        ]


def test_fit_raises_when_no_term_meets_min_document_frequency(spark):
    with pytest.raises(EmptyVocabularyError):
        Vocabulary.fit(add_text_features(make_text_df(spark, ["a a", "b b", ""])))


def test_single_pass_fit_matches_spark_count_vectorizer_and_idf(spark, small_dir):
    df = add_text_features(inputs.corpus(spark, small_dir))
    cv_model = CountVectorizer(inputCol="words_array", outputCol="counts", minDF=2).fit(
        df
    )
    idf = IDF(inputCol="counts", outputCol="weights").fit(cv_model.transform(df)).idf
    vocabulary = Vocabulary.fit(df, size=100_000)
    assert dict(zip(vocabulary.terms, vocabulary.idf, strict=True)) == pytest.approx(
        dict(zip(cv_model.vocabulary, idf, strict=True))
    )
