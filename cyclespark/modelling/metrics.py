"""Ranking and classification metrics for a binary target.

Metrics are computed from a table of *thresholds*: one row per distinct ``score``, with the
``positives`` and ``negatives`` that have exactly that score, and the ``true_positives`` and
``false_positives`` at or above it. Tied scores therefore always share a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from cyclespark.functions.numbers import ratio_or_zero, sigmoid
from cyclespark.operators.ordering import with_running_totals


def _class_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(
        count_if(col("target") == 1).alias("positives"),
        count_if(col("target") == 0).alias("negatives"),
    )


def counts_by_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the threshold table for groups of bounded size, such as one economy's months."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Scores rarely tie, so repartition by key once and reuse it for the aggregation and the window.
    return _class_counts(scored.repartition(*keys), keys).withColumns(
        {
            "true_positives": F.sum("positives").over(cumulative_window),
            "false_positives": F.sum("negatives").over(cumulative_window),
        }
    )


def average_precision(true_positives: Column, false_positives: Column) -> Column:
    """Sum precision times the increase in recall over thresholds; 0 if there are no positives.

    This is a step-wise sum. Trapezoidal integration is too optimistic when positives are rare.
    """
    precision = true_positives / (true_positives + false_positives)
    return ratio_or_zero(F.sum(col("positives") * precision), F.sum("positives"))


def roc_auc(true_positives: Column) -> Column:
    """Aggregate thresholds into the share of concordant positive-negative pairs; ties count half."""
    concordant_pairs = F.sum(col("negatives") * (true_positives - col("positives") / 2))
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def evaluate(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ranking, calibration and classification metrics per group from log-odds scores.

    A month is predicted positive if its probability is strictly above 0.5. A group with no model
    has null scores and gets null metrics.
    """
    positives = col("positives")
    negatives = col("negatives")
    probability = sigmoid(col("score"))
    squared_error = positives * (1 - probability) ** 2 + negatives * probability**2
    prediction = (col("score") > 0).cast("int")
    true_positives = F.sum(prediction * positives)
    metrics = {
        "pr_auc": average_precision(col("true_positives"), col("false_positives")),
        "roc_auc": roc_auc(col("true_positives")),
        "brier_score": F.sum(squared_error) / F.sum(positives + negatives),
        "precision": ratio_or_zero(
            true_positives, F.sum(prediction * (positives + negatives))
        ),
        "recall": ratio_or_zero(true_positives, F.sum(positives)),
    }
    return (
        counts_by_threshold(scored, keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("test_rows"),
            F.sum(positives).alias("test_positives"),
            *[
                when(count("score") > 0, value).alias(name)
                for name, value in metrics.items()
            ],
        )
    )


def compute_roc_pr_curves(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves per group: one ``point`` per threshold, highest first."""
    score_window = Window.partitionBy(*keys).orderBy(desc("score"))
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return counts_by_threshold(scored, keys).select(
        *keys,
        row_number().over(score_window).alias("point"),
        sigmoid(col("score")).alias("threshold"),
        true_positives,
        false_positives,
        (true_positives / (true_positives + false_positives)).alias("precision"),
        try_divide(true_positives, F.sum("positives").over(full_window)).alias(
            "recall"
        ),
        try_divide(false_positives, F.sum("negatives").over(full_window)).alias(
            "false_positive_rate"
        ),
    )


def compute_calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed positive rate per equal-width ``bin`` of predicted probability."""
    probability = col("probability")
    bin_number = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    return (
        scored.withColumn("probability", sigmoid(col("score")))
        .groupBy(bin_number.alias("bin"))
        .agg(
            count("*").alias("months"),
            F.sum("target").alias("positives"),
            avg(probability).alias("mean_probability"),
            avg("target").alias("observed_rate"),
            avg((probability - col("target")) ** 2).alias("brier_score"),
        )
    )


def compute_ranking_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ranking metrics for groups of any size, with PR AUC in both score directions."""
    cumulative_counts = with_running_totals(
        _class_counts(scored, keys), keys, "score", ["positives", "negatives"]
    )

    def at_or_below(count_col: str) -> Column:
        return col(f"running_{count_col}")

    def at_or_above(count_col: str) -> Column:
        return col(f"total_{count_col}") - at_or_below(count_col) + col(count_col)

    return cumulative_counts.groupBy(*keys).agg(
        F.sum(col("positives") + col("negatives")).alias("months"),
        F.sum("positives").alias("positives"),
        average_precision(at_or_above("positives"), at_or_above("negatives")).alias(
            "pr_auc_high"
        ),
        average_precision(at_or_below("positives"), at_or_below("negatives")).alias(
            "pr_auc_low"
        ),
        roc_auc(at_or_above("positives")).alias("roc_auc"),
    )
