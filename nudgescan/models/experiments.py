"""Model comparison experiments: cross-validation, grid search and feature ablation."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescan.concurrency import MAX_CONCURRENT_ACTIONS, map_concurrently
from nudgescan.functions.expressions import create_constant_df
from nudgescan.models.training import (
    CLASSIFIERS,
    repartition_deterministically,
    fit_concurrently,
    logistic_regression,
    score_with_classifiers,
)
from nudgescan.models.vocabulary import EmptyVocabularyError, Vocabulary
from nudgescan.operators.features import (
    KEYWORD_SCORES,
    SCALAR_FEATURES,
    add_text_features,
)
from nudgescan.operators.metrics import (
    accuracy_and_auroc,
    confusion_counts,
    fill_missing_keys,
    mark_most_accurate,
)
from nudgescan.operators.splits import BUCKETS, TEST_FILTER, TRAIN_FILTER
from nudgescan.operators.terms import add_up_statistics, term_statistics
from nudgescan.storage.scratch import cached, reliable_checkpoint

FOLDS = 5
# Random forest training caches each row as a dense array of bins, 4 KB per 1,000 terms.
FOREST_ROWS_PER_CORE = 150_000
FIRST_VALIDATION_BUCKET = 60
VOCABULARY_LIMITS = (250, 1000, 4000)
# L2 regularization strengths, in ascending order.
PENALTIES = {"none": 0.0, "light": 0.01, "strong": 0.1}
FEATURE_SETS = {
    "keywords": KEYWORD_SCORES,
    "scalars": SCALAR_FEATURES,
    "tfidf": ("tfidf_features",),
    "all": ("tfidf_features", *SCALAR_FEATURES),
}


def cross_validate(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Cross-validate both classifiers, fitting features and models on the training folds only.

    Terms are counted once per fold; each vocabulary is ranked by the training folds' summed counts.
    Folds run concurrently, with concurrency capped so that their random forests fit in memory.
    """
    fold = F.floor(F.col("bucket") * folds / BUCKETS).cast("int")
    with _cached_features(examples.withColumn("fold", fold)) as df:
        statistics = reliable_checkpoint(term_statistics(df, "fold"))
        fold_sizes = dict(
            statistics.filter("term = ''").select("fold", "row_count").collect()
        )
        if not fold_sizes:
            raise EmptyVocabularyError(
                "the vocabulary is empty: there are no usable texts"
            )

        def score_fold(fold_id: int) -> DataFrame:
            held_out = F.col("fold") == fold_id
            vocabulary = Vocabulary.from_statistics(
                add_up_statistics(statistics.filter(~held_out))
            )
            classifiers = {name: factory() for name, factory in CLASSIFIERS.items()}
            vectors = vocabulary.vectorizer().transform(df)
            scored_df = _fit_and_score(vectors, held_out, classifiers, "model")
            return scored_df.withColumn("fold", F.lit(fold_id))

        max_concurrency = _max_concurrent_forests(
            df.sparkSession, sum(fold_sizes.values())
        )
        scored_df = _run_trials(
            df.sparkSession, score_fold, fold_sizes, max_concurrency
        )
    return accuracy_and_auroc(scored_df, ["model", "fold"]).selectExpr(
        "model",
        "fold",
        f"{sum(fold_sizes.values())} - row_count AS train_rows",
        "row_count AS test_rows",
        "accuracy",
        "auroc",
    )


def search_linear_settings(examples: DataFrame) -> DataFrame:
    """Grid-search vocabulary limits and L2 penalties, validating on part of the training split.

    Selects the most accurate combination, breaking ties by smaller limit, then weaker penalty.
    """
    spark = examples.sparkSession
    is_validation = F.col("bucket") >= FIRST_VALIDATION_BUCKET
    with _cached_features(examples.filter(TRAIN_FILTER)) as df:
        largest_vocabulary = Vocabulary.fit(
            df.filter(~is_validation), max(VOCABULARY_LIMITS)
        )

        def score_vocabulary_limit(limit: int) -> DataFrame:
            classifiers = {
                name: logistic_regression(value) for name, value in PENALTIES.items()
            }
            vectors = largest_vocabulary.first(limit).vectorizer().transform(df)
            scored_df = _fit_and_score(vectors, is_validation, classifiers, "penalty")
            return scored_df.withColumn("vocabulary_limit", F.lit(limit))

        scored_df = _run_trials(spark, score_vocabulary_limit, VOCABULARY_LIMITS)
    grid_df = create_constant_df(
        spark,
        [
            {"vocabulary_limit": limit, "penalty": name, "strength": strength}
            for limit in VOCABULARY_LIMITS
            for name, strength in PENALTIES.items()
        ],
        "vocabulary_limit int, penalty string, strength double",
    )
    keys = ["vocabulary_limit", "penalty"]
    metrics_df = fill_missing_keys(grid_df, confusion_counts(scored_df, keys))
    return mark_most_accurate(metrics_df, "vocabulary_limit", "strength").selectExpr(
        *keys,
        f"least(vocabulary_limit, {len(largest_vocabulary.terms)}) AS vocabulary_size",
        "row_count AS validation_rows",
        "accuracy",
        "selected",
    )


def measure_feature_sets(examples: DataFrame) -> DataFrame:
    """Fit logistic regression on each of ``FEATURE_SETS`` and evaluate it on the test split."""
    with _cached_features(examples) as df:
        vocabulary = Vocabulary.fit(df)
        assemblers = [
            VectorAssembler(inputCols=list(columns), outputCol=name)
            for name, columns in FEATURE_SETS.items()
        ]
        vectors = PipelineModel([vocabulary.vectorizer(), *assemblers]).transform(df)
        classifiers = {
            name: logistic_regression().setFeaturesCol(name) for name in FEATURE_SETS
        }
        scored_df = _fit_and_score(
            vectors, F.expr(TEST_FILTER), classifiers, "feature_set"
        )
    sizes = {"tfidf_features": len(vocabulary.terms)}
    feature_sets = create_constant_df(
        examples.sparkSession,
        [
            {
                "feature_set": name,
                "feature_count": sum(sizes.get(column, 1) for column in columns),
            }
            for name, columns in FEATURE_SETS.items()
        ],
        "feature_set string, feature_count int",
    )
    return fill_missing_keys(
        feature_sets, accuracy_and_auroc(scored_df, ["feature_set"])
    ).selectExpr(
        "feature_set", "feature_count", "row_count AS test_rows", "accuracy", "auroc"
    )


@contextmanager
def _cached_features(examples: DataFrame) -> Iterator[DataFrame]:
    """Repartition deterministically, add text features and cache the result for repeated fits."""
    df = add_text_features(
        repartition_deterministically(examples, examples.count())
    ).drop("text", "text_cleaned")
    with cached(df):
        yield df


def _max_concurrent_forests(spark: SparkSession, row_count: int) -> int:
    row_capacity = FOREST_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(row_capacity // row_count, 1), MAX_CONCURRENT_ACTIONS)


def _run_trials(
    spark: SparkSession,
    trial: Callable[[int], DataFrame],
    settings: Iterable[int],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> DataFrame:
    return reduce(DataFrame.union, map_concurrently(spark, trial, settings, at_once))


def _fit_and_score(
    vectors: DataFrame,
    held_out: Column,
    classifiers: dict[str, Classifier],
    name_column: str,
) -> DataFrame:
    """Fit each classifier on the training rows and checkpoint its scores for the held-out rows."""
    feature_columns = sorted(
        {classifier.getFeaturesCol() for classifier in classifiers.values()}
    )
    df = vectors.select("label_index", *feature_columns, held_out.alias("held_out"))
    with cached(df) as row_count:
        models = fit_concurrently(
            classifiers.values(), df.filter("NOT held_out"), row_count
        )
        models_by_name = dict(zip(classifiers, models, strict=True))
        return reliable_checkpoint(
            score_with_classifiers(df.filter("held_out"), models_by_name, name_column)
        )
