"""Tests for accuracy, AUROC, threshold sweeps and model selection."""

import random

import pytest

from nudgescan.models.selection import compare_models
from nudgescan.operators.metrics import (
    accuracy_and_auroc,
    binned_auroc,
    sweep_thresholds,
)
from tests import by_hand
from tests.helpers import collect_tuples

SCORED_SCHEMA = "model string, label_index int, score double, predicted int"


def test_accuracy_and_auroc_match_known_values(spark):
    rows = [(1, 0.9, 1), (1, 0.6, 1), (0, 0.6, 1), (0, 0.2, 0), (1, 0.1, 0)]
    scored_df = spark.createDataFrame([("m", *row) for row in rows], SCORED_SCHEMA)
    metrics = accuracy_and_auroc(scored_df, ["model"]).first()
    assert (metrics.accuracy, metrics.auroc) == pytest.approx((0.6, 3.5 / 6))


def test_exact_and_binned_auroc_match_pairwise_reference(spark, as_if_large):
    rng = random.Random(2)
    labels = rng.choices([-1, 0, 1, 2], k=4000)
    samples = {
        "smooth": [(label, rng.gauss(label, 2)) for label in labels],
        "half tied": [(label, max(rng.gauss(label, 2), 0.5)) for label in labels],
        "all tied": [(label, 1.0) for label in labels],
        "few positives": [(int(i < 3), rng.random()) for i in range(4000)],
        "one class": [(1, rng.random()) for _ in range(10)],
    }
    scored_df = spark.createDataFrame(
        [(name, *row, 0) for name, rows in samples.items() for row in rows],
        SCORED_SCHEMA,
    )
    expected = {name: by_hand.auroc(rows) for name, rows in samples.items()}
    for metric_fn, tolerance in ((accuracy_and_auroc, 1e-12), (binned_auroc, 0.003)):
        actual = dict(
            collect_tuples(metric_fn(scored_df, ["model"]).select("model", "auroc"))
        )
        assert actual == pytest.approx(expected, abs=tolerance)


def test_probability_equal_to_threshold_is_not_flagged(spark):
    probabilities = [
        step / 100 + offset for step in range(101) for offset in (0, 1e-15, 0.005)
    ]
    scored_df = spark.createDataFrame(
        [(1, min(value, 1.0)) for value in probabilities],
        "label_index int, probability double",
    )
    actual = dict(
        collect_tuples(
            sweep_thresholds(scored_df).select("cutoff_percent", "true_positives")
        )
    )
    assert actual == {
        cutoff: sum(value > cutoff / 100 for value in probabilities)
        for cutoff in range(1, 100)
    }


@pytest.mark.parametrize(
    ("forest_correct", "winner"),
    [(9, "random_forest"), (8, "logistic_regression"), (7, "logistic_regression")],
)
def test_forest_is_selected_only_with_strictly_higher_accuracy(
    spark, forest_correct, winner
):
    rows = [
        (model, i % 2, score_sign * (i % 2), i % 2 if i < num_correct else 1 - i % 2)
        for model, num_correct, score_sign in [
            ("logistic_regression", 8, -1.0),
            ("random_forest", forest_correct, 1.0),
        ]
        for i in range(10)
    ]
    comparison_df = compare_models(spark.createDataFrame(rows, SCORED_SCHEMA))
    assert collect_tuples(comparison_df.filter("selected").select("model")) == [
        (winner,)
    ]
