"""Model selection between logistic regression and random forest, using rows scored by both.

The random forest is selected only if it is strictly more accurate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.functions.expressions import create_constant_df
from nudgescan.models.detector import LOGISTIC_REGRESSION, MODEL_NAMES
from nudgescan.operators.metrics import (
    accuracy_and_auroc,
    confusion_counts,
    fill_missing_keys,
    mark_most_accurate,
)


def compare_models(scored_df: DataFrame) -> DataFrame:
    """Return ``test_rows``, ``accuracy``, ``auroc`` and a ``selected`` flag per ``model``."""
    return _with_selected(accuracy_and_auroc(scored_df, ["model"])).selectExpr(
        "model", "row_count AS test_rows", "accuracy", "auroc", "selected"
    )


def select_best_model(scored_df: DataFrame) -> str:
    """Return the name of the model :func:`compare_models` selects, without computing AUROC."""
    return (
        _with_selected(confusion_counts(scored_df, ["model"]))
        .filter("selected")
        .first()
        .model
    )


def fill_missing_models(metrics_df: DataFrame) -> DataFrame:
    """Ensure each model has a metrics row, even if no rows were scored."""
    models = [{"model": name} for name in MODEL_NAMES]
    return fill_missing_keys(
        create_constant_df(metrics_df.sparkSession, models, "model string"), metrics_df
    )


def _with_selected(metrics_df: DataFrame) -> DataFrame:
    return mark_most_accurate(
        fill_missing_models(metrics_df), F.col("model") != LOGISTIC_REGRESSION
    )
