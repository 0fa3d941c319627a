"""Model training: holdout accuracy, reproducibility and persistence."""

from collections import Counter
from statistics import fmean
from threading import get_ident

import numpy as np
import pytest
from pyspark.sql import Row

from nudgescan.functions.keywords import BUILT_IN_LISTS
from nudgescan.jobs.corpus import train_from_files, train_tables
from nudgescan.jobs.requested_urls import train_and_analyze
from nudgescan.models import experiments
from nudgescan.models.export import build_feature_table, node_table
from nudgescan.models.inspection import keyword_coefficients
from nudgescan.models.loading import load_detector
from nudgescan.models.tabular import FeatureTable, ForestDetector, LinearDetector
from nudgescan.models.training import Trainer
from nudgescan.models.vocabulary import EmptyVocabularyError
from nudgescan.operators.features import SCALAR_FEATURES
from nudgescan.operators.splits import split_by_key
from nudgescan.plans import corpus_sql, inputs, requested_urls, texts_sql, training
from nudgescan.sources.tables import PAGE_REQUESTS, PAGE_RESPONSES
from nudgescan.storage.results import read_current
from tests import by_hand
from tests.expected import (
    FETCH_ERROR_MESSAGE,
    expected_for,
    group_by_key,
    expected_predictions,
)
from tests.helpers import assert_same_rows, collect_tuples, run_sql, make_text_df

EXAMPLES_SCHEMA = "text_id long, text string, label_index int, side string"
VALID_LABEL_FILTER = "label_index BETWEEN 0 AND 99"


@pytest.fixture(scope="module")
def buckets(sample_dir) -> dict[int, int]:
    """Map text_id to its split bucket for every row with a valid training label."""
    sql = f"SELECT text_id, bucket FROM ({corpus_sql.SPLIT_ASSIGNMENTS}) WHERE {VALID_LABEL_FILTER}"
    return dict(collect_tuples(run_sql(sql, sample_dir)))


@pytest.mark.parametrize(
    ("query", "accuracy", "auroc"),
    [
        (training.train_logistic_regression, 0.78, 0.8),
        (training.train_random_forest, 0.62, 0.75),
    ],
)
def test_classifiers_meet_holdout_metric_thresholds(
    spark, sample_dir, buckets, query, accuracy, auroc
):
    rows = query(spark, sample_dir).collect()
    holdout_ids = [text_id for text_id, bucket in buckets.items() if bucket >= 80]
    assert sorted(row.text_id for row in rows) == sorted(holdout_ids)
    assert fmean(row.prediction == row.label_index for row in rows) >= accuracy
    assert by_hand.auroc((row.label_index, row.probability) for row in rows) >= auroc
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.prediction == 1 for row in rows if row.probability > 0.5)


def test_training_is_reproducible_and_saves_selected_model(
    spark, sample_dir, tmp_path, set_conf
):
    first_run_metrics = (
        training.train_detector(spark, sample_dir).orderBy("model").collect()
    )
    set_conf(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.files.maxPartitionBytes": "20000",
        }
    )
    detector, _ = train_from_files(
        spark, inputs.corpus_folder(spark, sample_dir), str(tmp_path)
    )
    assert_same_rows(read_current(spark, str(tmp_path / "metrics")), first_run_metrics)

    linear, forest = first_run_metrics
    valid_rows_sql = f"FROM ({corpus_sql.PREPARED_RECORDS}) WHERE {VALID_LABEL_FILTER}"
    for row in first_run_metrics:
        assert (
            row.train_rows + row.test_rows
            == row.corpus_rows
            == len(run_sql(valid_rows_sql, sample_dir))
        )
        assert row.test_rows / row.corpus_rows == pytest.approx(0.2, abs=0.04)
        assert row.auroc >= 0.75
    assert forest.selected == (forest.accuracy > linear.accuracy) != linear.selected
    assert max(linear.accuracy, forest.accuracy) >= 0.78

    loaded = load_detector(spark, str(tmp_path / "detector"))
    texts_df = inputs.texts(spark, sample_dir)
    assert loaded.name == (forest if forest.selected else linear).model
    assert_same_rows(
        loaded.classify(texts_df), collect_tuples(detector.classify(texts_df))
    )


def test_training_raises_on_empty_vocabulary(spark, empty_dir):
    with pytest.raises(EmptyVocabularyError, match="the vocabulary is empty"):
        training.train_detector(spark, empty_dir)


def test_end_to_end_pipeline_returns_result_for_every_request(spark, odd_dir):
    results_df = requested_urls.train_and_analyze_requests(spark, odd_dir)
    expected = expected_for(odd_dir).analyze_requested_pages()
    assert_same_rows(
        results_df.drop("model", "prediction"), [row[:2] + row[3:] for row in expected]
    )
    assert results_df.filter("(prediction IS NULL) = (error IS NULL)").isEmpty()
    assert results_df.select("model").distinct().count() == 1


def test_end_to_end_predictions_match_saved_detector(spark, small_dir, tmp_path):
    source_paths = PAGE_REQUESTS.path(small_dir), PAGE_RESPONSES.path(small_dir)
    results_df = train_and_analyze(
        spark, inputs.corpus_folder(spark, small_dir), *source_paths, str(tmp_path)
    )
    expected = expected_predictions(
        spark, load_detector(spark, str(tmp_path / "detector")), small_dir
    )
    assert {prediction for _, prediction in expected} == {True, False, None}
    assert_same_rows(results_df.select("request_id", "prediction"), expected)
    plan_results_df = requested_urls.train_and_analyze_requests(spark, small_dir)
    assert_same_rows(plan_results_df.select("request_id", "prediction"), expected)


def test_reloaded_detectors_match_originals_on_edge_case_texts(spark, odd_dir):
    rows = training.save_and_reload_detector(spark, odd_dir).collect()
    documents = expected_for(odd_dir).table("documents")
    assert (
        len({(row.model, row.doc_id) for row in rows})
        == len(rows)
        == 2 * len(documents)
    )
    for row in rows:
        assert row.probability_after == pytest.approx(row.probability_before, abs=1e-9)
        assert row.same_class and row.prediction is not None


def test_saved_detector_preserves_keyword_lists(spark, tmp_path, monkeypatch):
    rows = [
        (n, ("a plain mug", "hurry a mug")[n % 2], n % 2, "train") for n in range(20)
    ]
    trainer = Trainer.prepare(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    trainer.fit_detectors()["random_forest"].save(spark, str(tmp_path))
    monkeypatch.setitem(BUILT_IN_LISTS, "urgency", ("plain",))
    loaded = load_detector(spark, str(tmp_path))
    assert "hurry" in loaded.text_features.keyword_lists["urgency"]
    predictions_df = loaded.classify(
        make_text_df(spark, ["a plain mug", "hurry a mug"])
    )
    assert_same_rows(
        predictions_df.drop("probability"),
        [("a plain mug", False), ("hurry a mug", True)],
    )


def test_exported_table_predictions_match_fitted_models(spark, small_dir):
    corpus_df = inputs.corpus(spark, small_dir).filter("label_index IN (0, 1)")
    trainer = Trainer.prepare(split_by_key(corpus_df))
    linear, forest = trainer.fit_detectors().values()
    features = FeatureTable.from_frame(
        build_feature_table(spark, trainer.vocabulary, linear.classifier)
    )
    nodes_df = node_table(spark, trainer.vocabulary, forest.classifier)
    for fitted, exported in [
        (linear, LinearDetector(features)),
        (forest, ForestDetector.from_frame(features, nodes_df)),
    ]:
        columns = ("text_id", "probability", "prediction")
        expected = collect_tuples(fitted.classify(corpus_df).select(*columns))
        assert_same_rows(exported.classify(corpus_df).select(*columns), expected)


def test_forest_counts_only_terms_used_in_splits(spark):
    features = FeatureTable(
        [Row(feature=f"w{n}", idf=2.0) for n in range(50_000)], [], 0.0
    )
    make_node = Row(
        "tree_no", "node_no", "is_leaf", "feature", "threshold", "flagged_share"
    )
    left_leaf = make_node(0, 2, True, "", 0.0, 0.25)
    right_leaf = make_node(0, 3, True, "", 0.0, 0.75)
    forest = ForestDetector(
        features, [make_node(0, 1, False, "w777", 3.0, 0.5), left_leaf, right_leaf]
    )
    texts_df = make_text_df(spark, ["w1 w777", "w777 w2 w777", None])
    predictions = forest.classify(texts_df).collect()
    assert [row.probability for row in predictions] == [0.25, 0.75, 0.25]
    assert {row.tested_counts.size for row in predictions} == {1}
    single_leaf_forest = ForestDetector(features, [make_node(0, 1, True, "", 0.0, 0.5)])
    assert_same_rows(
        single_leaf_forest.classify(texts_df).select("probability"), [(0.5,)] * 3
    )


def test_trained_detector_tables_meet_holdout_auroc_threshold(spark, sample_dir):
    rows = training.train_detector_tables(spark, sample_dir).collect()
    assert sorted(row.selected for row in rows) == [False, True]
    assert all(row.auroc >= 0.75 for row in rows)


def test_detector_tables_are_retrained_after_failure_between_writes(
    spark, small_dir, tmp_path, monkeypatch
):
    corpus_folder = inputs.corpus_folder(spark, small_dir)
    failing_df = spark.sql("SELECT int(raise_error('stop')) AS node_id")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr("nudgescan.jobs.corpus.node_table", lambda *_: failing_df)
        train_tables(spark, corpus_folder, str(tmp_path))
    assert train_tables(spark, corpus_folder, str(tmp_path)).count() == 2
    assert load_detector(spark, str(tmp_path), "random_forest").nodes
    with pytest.raises(ValueError, match="more than 5 rows"):
        ForestDetector.load(spark, str(tmp_path), max_nodes=5)


def test_features_can_be_fitted_on_train_split_only(spark):
    rows = [
        (n, *(("seen", 0, "train"), ("hidden", 1, "test"))[n % 2]) for n in range(6)
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    assert Trainer.prepare(examples_df).vocabulary.terms == ["hidden", "seen"]
    assert Trainer.prepare(examples_df, fit_features_on="train").vocabulary.terms == [
        "seen"
    ]


def test_detectors_trained_on_only_negatives_predict_negative(spark):
    examples_df = spark.createDataFrame(
        [(n, f"a mug {n}", 0, "train") for n in range(9)], EXAMPLES_SCHEMA
    )
    for detector in Trainer.prepare(examples_df).fit_detectors().values():
        assert collect_tuples(detector.classify(make_text_df(spark, ["hurry"]))) == [
            ("hurry", 0.0, False)
        ]


def test_category_classifier_meets_accuracy_threshold(spark, sample_dir):
    predictions_df = training.train_category_classifier(spark, sample_dir)
    sql = f"""
        SELECT text_id, lower(trim(category, ' ')) AS class FROM ({corpus_sql.TEST_ROWS})
        WHERE class != ''"""
    assert_same_rows(
        predictions_df.select("text_id", "category"),
        collect_tuples(run_sql(sql, sample_dir)),
    )
    assert (
        fmean(
            row.category == row.predicted_category for row in predictions_df.collect()
        )
        >= 0.75
    )


@pytest.mark.parametrize("data_dir", ["large_dir", "odd_dir"], indirect=True)
def test_pattern_report_categorizes_all_flagged_passages(spark, data_dir, large_dir):
    expected = expected_for(data_dir)
    rows = requested_urls.report_page_patterns(spark, data_dir).collect()
    assert {row.url for row in rows} == {
        request.url for request in expected.requests
    } - {None}
    assert len({(row.url, row.category) for row in rows}) == len(rows)
    category_by_example = {row.example: row.category for row in rows}
    for url, url_rows in group_by_key(rows, lambda row: row.url):
        page = expected.visit(url)
        flagged = (
            [text for text in page.passages if expected.margin(text) > 0]
            if page.text
            else []
        )
        score = (
            np.exp(-np.logaddexp(0, -expected.margin(page.text))) if page.text else None
        )
        assert sum(row.passages for row in url_rows) == len(flagged)
        for row in url_rows:
            assert (row.score, row.error) == (
                pytest.approx(score),
                None if page.text else FETCH_ERROR_MESSAGE,
            )
            assert row.example == next(
                (x for x in flagged if category_by_example.get(x) == row.category), None
            )
            assert (row.category == "none") == (not flagged)
    if data_dir == large_dir:
        sql = f"SELECT text, lower(trim(category, ' ')) AS kind FROM ({corpus_sql.CLEAN_CORPUS})"
        labeled_pairs = set(
            collect_tuples(run_sql(f"{sql} WHERE kind NOT IN ('', 'none')", data_dir))
        )
        labeled_texts = {text for text, _ in labeled_pairs}
        matched_rows = [row for row in rows if row.example in labeled_texts]
        assert (
            fmean((row.example, row.category) in labeled_pairs for row in matched_rows)
            >= 0.8
        )


def test_cross_validation_covers_every_row_once(spark, sample_dir, buckets):
    fold_sizes = Counter(bucket // 20 for bucket in buckets.values())
    result = training.cross_validate_detectors(spark, sample_dir).collect()
    assert len(result) == 10
    for _, rows in group_by_key(result, lambda row: row.model):
        assert {row.fold: row.test_rows for row in rows} == fold_sizes
        assert all(row.train_rows + row.test_rows == len(buckets) for row in rows)
        assert fmean(row.auroc for row in rows) >= 0.75


def test_folds_exceeding_memory_budget_are_fitted_sequentially(spark, monkeypatch):
    examples_df = spark.range(200).selectExpr(
        "id AS text_id",
        "if(id % 2 = 0, 'plain words', 'hurry now') AS text",
        "int(id % 2) AS label_index",
        "int(id % 100) AS bucket",
    )
    thread_ids = set()
    fit_and_score = experiments._fit_and_score

    def fit_and_score_spy(*args):
        thread_ids.add(get_ident())
        return fit_and_score(*args)

    monkeypatch.setattr(experiments, "_fit_and_score", fit_and_score_spy)
    monkeypatch.setattr(experiments, "FOREST_ROWS_PER_CORE", 10)
    metrics_df = experiments.cross_validate(examples_df, folds=2).drop("model")
    assert len(thread_ids) == 1
    assert_same_rows(metrics_df, [(fold, 100, 100, 1.0, 1.0) for fold in (0, 1)] * 2)


def test_grid_search_selects_simplest_model_with_best_accuracy(
    spark, sample_dir, buckets
):
    rows = training.tune_logistic_regression(spark, sample_dir).collect()
    penalties = ["none", "light", "strong"]
    rows.sort(
        key=lambda row: (
            -row.accuracy,
            row.vocabulary_limit,
            penalties.index(row.penalty),
        )
    )
    assert [row.selected for row in rows] == [True] + [False] * 8
    assert rows[0].accuracy >= 0.82
    assert {row.validation_rows for row in rows} == {
        sum(60 <= b < 80 for b in buckets.values())
    }
    assert all(0 < row.vocabulary_size <= row.vocabulary_limit for row in rows)


def test_tfidf_features_outperform_scalar_features(spark, sample_dir):
    comparison_df = training.compare_feature_sets(spark, sample_dir)
    metrics = {row.feature_set: row for row in comparison_df.collect()}
    vocab_size = len(run_sql(corpus_sql.VOCABULARY, sample_dir))
    feature_counts = {
        "keywords": 3,
        "scalars": 5,
        "tfidf": vocab_size,
        "all": vocab_size + 5,
    }
    assert {name: row.feature_count for name, row in metrics.items()} == feature_counts
    assert all(
        0.58 <= metrics[name].auroc < metrics["tfidf"].auroc
        for name in ("keywords", "scalars")
    )
    assert all(metrics[name].auroc >= 0.8 for name in ("tfidf", "all"))


def test_importances_sum_to_one_over_features_used_in_splits(spark, sample_dir):
    rows = (
        training.forest_feature_importance(spark, sample_dir)
        .orderBy("feature_no")
        .collect()
    )
    assert tuple(row.feature for row in rows[-5:]) == SCALAR_FEATURES
    assert 20 <= sum(row.splits for row in rows) <= 620
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert all((row.importance > 0) == (row.splits > 0) for row in rows)


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "large_dir", "odd_dir"], indirect=True
)
def test_keyword_model_maximizes_likelihood(spark, data_dir):
    coefficients = dict(collect_tuples(training.fit_keyword_model(spark, data_dir)))
    sql = f"""
        SELECT (label_index > 0)::INT, {", ".join(coefficients)}
        FROM (SELECT 1 AS intercept, * FROM ({corpus_sql.CLEAN_CORPUS}))
        JOIN ({texts_sql.TEXT_FEATURES}) USING (text_id)"""
    data = np.array(collect_tuples(run_sql(sql, data_dir)))
    labels, design_matrix = data[:, 0], data[:, 1:]
    residuals = labels - 1 / (1 + np.exp(-design_matrix @ list(coefficients.values())))
    assert design_matrix.T @ residuals == pytest.approx(np.zeros(4), abs=1e-7)


@pytest.mark.parametrize(
    "rows",
    [[], [("a", 0), ("hurry", 0)], [("a", 0), ("a", 1)], [("a", 0), ("hurry", 1)]],
)
def test_keyword_model_returns_four_coefficients_for_degenerate_data(spark, rows):
    corpus_df = spark.createDataFrame(rows, "text string, label_index int")
    assert keyword_coefficients(corpus_df).count() == 4


@pytest.mark.parametrize(
    "query",
    [
        training.cross_validate_detectors,
        training.tune_logistic_regression,
        training.compare_feature_sets,
        training.train_category_classifier,
    ],
)
def test_experiments_handle_edge_case_rows(spark, odd_dir, query):
    assert query(spark, odd_dir).collect()
