"""Classifier evaluation metrics.

The *scored* input has the true ``label_index``, the ``predicted`` class and a ``score`` that
increases with the likelihood of class 1. A row is positive if its label is greater than 0. ``by``
lists the grouping columns that identify each model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgescan.functions.expressions import constant_array, create_constant_df
from nudgescan.operators.skew import SLICE, with_ordered_slices

ROC_POINTS = 1000
CALIBRATION_BINS = 10

_CLASS_COUNTS = (
    "count_if(label_index > 0) AS positives",
    "count_if(label_index <= 0) AS negatives",
)


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``accuracy`` and the binary confusion matrix per group."""
    return _aggregate(
        scored,
        by,
        "count(*) AS row_count",
        "avg(int(predicted = label_index)) AS accuracy",
        "count_if(predicted > 0 AND label_index > 0) AS true_positives",
        "count_if(predicted > 0 AND label_index <= 0) AS false_positives",
        "count_if(predicted <= 0 AND label_index > 0) AS false_negatives",
        "count_if(predicted <= 0 AND label_index <= 0) AS true_negatives",
    )


def accuracy_and_auroc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``positives``, ``negatives``, ``accuracy`` and the exact ``auroc``.

    AUROC is the fraction of concordant positive-negative pairs, with ties counted as half. It is
    null if only one class is present. Pairs are counted with cumulative sums, first within range
    partitions of the scores and then across them, so no single task sorts all scores.
    """
    score_counts = _aggregate(
        scored,
        [*by, "score"],
        *_CLASS_COUNTS,
        "count_if(predicted = label_index) AS correct",
    )
    sliced = with_ordered_slices(_with_tied_pairs(score_counts), [*by, "score"])
    totals = _count_ordered_pairs(
        _count_ordered_pairs(sliced, [*by, SLICE], "score"), by, SLICE
    )
    return totals.selectExpr(
        *by,
        "positives + negatives AS row_count",
        "positives",
        "negatives",
        "correct / (positives + negatives) AS accuracy",
        "try_divide(pairs, double(positives) * negatives) AS auroc",
    )


def binned_auroc(
    scored: DataFrame, by: Sequence[str], points: int = ROC_POINTS
) -> DataFrame:
    """Compute exact class counts and approximate ``auroc`` from a curve of ``points`` points.

    Each class's score distribution is approximated by evenly spaced quantiles, computed in one
    pass. The error is at most ``3 / points``, regardless of class imbalance or ties.
    """
    num_quantiles = points // 2
    percentiles = constant_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
    )
    class_quantiles = scored.groupBy(
        *by, F.expr("int(label_index > 0) AS label_index")
    ).agg(
        F.count("*").alias("class_rows"),
        F.percentile_approx("score", percentiles, accuracy=2 * points).alias("scores"),
    )
    score_counts = _aggregate(
        class_quantiles.select(
            "*", F.posexplode_outer("scores").alias("place", "score")
        ),
        [*by, "score"],
        *_CLASS_COUNTS,
        "sum(if(place = 0 AND label_index = 1, class_rows, 0)) AS positive_rows",
        "sum(if(place = 0 AND label_index = 0, class_rows, 0)) AS negative_rows",
    )
    return _count_ordered_pairs(_with_tied_pairs(score_counts), by, "score").selectExpr(
        *by,
        "positive_rows AS positives",
        "negative_rows AS negatives",
        "try_divide(pairs, positives * negatives) AS auroc",
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and false positive rate at thresholds from 1% to 99%.

    A row is predicted positive if its ``probability`` is strictly above the threshold.
    """
    max_thresholds = scored.selectExpr(
        "label_index", "probability", "int(rint(probability * 100)) AS nearest"
    ).selectExpr("label_index", "nearest - int(probability <= nearest / 100) AS passed")
    # A zero-count row ensures that every threshold is returned even for empty input.
    zero_counts = create_constant_df(
        scored.sparkSession,
        [{"passed": 0, "positives": 0, "negatives": 0}],
        "passed int, positives bigint, negatives bigint",
    )
    histogram = _aggregate(max_thresholds, ["passed"], *_CLASS_COUNTS).unionByName(
        zero_counts
    )
    return _aggregate(
        histogram.selectExpr("*", "explode(sequence(1, 99)) AS cutoff_percent"),
        ["cutoff_percent"],
        "sum(if(passed >= cutoff_percent, positives, 0)) AS true_positives",
        "sum(if(passed >= cutoff_percent, negatives, 0)) AS false_positives",
        "sum(positives) AS all_positives",
        "sum(negatives) AS all_negatives",
    ).selectExpr(
        "cutoff_percent",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, all_positives) AS recall_rate",
        "try_divide(false_positives, all_negatives) AS false_alarm_rate",
    )


def calibration(scored: DataFrame, num_bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compute predicted and observed positive rates per non-empty ``probability`` bin (0-based)."""
    bin_expr = f"int(least(floor(probability * {num_bins}), {num_bins - 1}))"
    return _aggregate(
        scored.selectExpr("label_index", "probability", f"{bin_expr} AS band"),
        ["band"],
        "count(*) AS row_count",
        "avg(probability) AS mean_probability",
        "avg(int(label_index > 0)) AS positive_share",
    )


def fill_missing_keys(keys: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join ``metrics`` to a small, fixed key set, defaulting to zero counts and null rates.

    ``metrics`` has no more rows than there are keys, so it is safe to broadcast.
    """
    join_keys = [column for column in keys.columns if column in metrics.columns]
    count_cols = [
        column for column, data_type in metrics.dtypes if data_type == "bigint"
    ]
    return keys.join(F.broadcast(metrics), join_keys, "left").fillna(0, count_cols)


def mark_most_accurate(candidates: DataFrame, *tie_breakers: str | Column) -> DataFrame:
    """Flag the row with the highest ``accuracy`` as ``selected``; intended for small inputs.

    Ties are resolved by ``tie_breakers`` in ascending order.
    """
    row = F.struct(*candidates.columns).alias("row")
    sort_key = F.struct(-F.coalesce("accuracy", F.lit(-1.0)), *tie_breakers, row)
    return (
        candidates.agg(F.sort_array(F.collect_list(sort_key)).alias("ranking"))
        .select(F.posexplode("ranking"))
        .selectExpr("col.row.*", "pos = 0 AS selected")
    )


def _aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def _with_tied_pairs(score_counts: DataFrame) -> DataFrame:
    return score_counts.withColumn("pairs", F.expr("double(positives) * negatives / 2"))


def _count_ordered_pairs(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge score-ordered partial aggregates, adding the concordant pairs that span two of them."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = F.coalesce(F.sum("negatives").over(window), F.lit(0.0))
    count_cols = [column for column in df.columns if column not in (*by, order_col)]
    return (
        df.withColumn(
            "pairs", F.col("pairs") + F.col("positives") * preceding_negatives
        )
        .groupBy(*by)
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )
