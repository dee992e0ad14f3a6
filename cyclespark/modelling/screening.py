"""Univariate screening: measure each series' predictive power and stability at each horizon.

``panel`` is the output of ``panels.monthly_panel``, and ``targets`` is the output of
``labels.forward_targets`` for the same observations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cyclespark.modelling import metrics, solvers
from cyclespark.modelling.folds import fold_test_size, fold_train_size
from cyclespark.modelling.labels import target_name
from cyclespark.operators.joins import salted_join
from cyclespark.operators.panels import join_month_columns, collect_series_values
from cyclespark.operators.selection import select_series
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY, SERIES_KEY
from cyclespark.session import limit_arrow_batch_size
from cyclespark.settings import DEFAULT_SETTINGS, Settings

RESULT_SCHEMA = """
    economy_id bigint, indicator_code string, horizon int, n_rows bigint, mean_pr_auc double,
    std_pr_auc double, min_pr_auc double, stability_gap double
"""
RANKING_KEY = [*ECONOMY_KEY, "horizon"]
# Round scores to this many decimal places before ranking so floating-point noise cannot break ties.
RANKING_DECIMALS = 9


def _fit_and_score_folds(values: Column, targets: Column, num_folds: int) -> Column:
    """Return a univariate model's slope and average precision per walk-forward fold of a series."""

    @arrow_udf(
        "array<struct<train_positives bigint, test_positives bigint, slope double, pr_auc double>>"
    )
    def score_folds(
        values: pa.Array, targets: pa.Array, train_sizes: pa.Array, test_size: pa.Array
    ) -> pa.Array:
        scaled_values = solvers.to_scaled_integers(values.flatten())
        is_positive = targets.flatten().to_numpy() == 1
        offsets = np.repeat(solvers.get_offsets_and_lengths(values)[0], num_folds)
        num_train = train_sizes.flatten().to_numpy()
        num_test = np.repeat(test_size.to_numpy(), num_folds)

        slope = np.full(len(offsets), np.nan)
        pr_auc = np.full(len(offsets), np.nan)
        valid_folds = np.flatnonzero(num_test)
        for batch_positions in solvers.iter_fit_batches(num_train[valid_folds]):
            batch = valid_folds[batch_positions]
            idx, mask = solvers.build_padded_indices(offsets[batch], num_train[batch])
            model = solvers.fit(scaled_values[idx][:, None, :], is_positive[idx], mask)
            slope[batch] = model["coefficient"][:, 0]
            # With one feature, ranking by the signed values is exactly equivalent to using log-odds.
            idx, mask = solvers.build_padded_indices(
                offsets[batch] + num_train[batch], num_test[batch]
            )
            signed_values = model["direction"] * scaled_values[idx]
            pr_auc[batch] = solvers.average_precision(
                signed_values, is_positive[idx], mask
            )

        cum_positives = np.r_[0, np.cumsum(is_positive)]
        fields = {
            "train_positives": pa.array(
                cum_positives[offsets + num_train] - cum_positives[offsets]
            ),
            "test_positives": pa.array(
                cum_positives[offsets + num_train + num_test]
                - cum_positives[offsets + num_train]
            ),
            "slope": pa.array(slope, mask=np.isnan(slope)),
            "pr_auc": pa.array(pr_auc, mask=np.isnan(slope)),
        }
        return solvers.to_list_array(
            pa.StructArray.from_arrays(fields.values(), fields), num_folds
        )

    num_rows = size(values)
    train_sizes = array(
        *[fold_train_size(num_rows, fold, num_folds) for fold in range(num_folds)]
    )
    return score_folds(
        values, targets, train_sizes, fold_test_size(num_rows, num_folds)
    )


def fold_scores(
    panel: DataFrame,
    targets: DataFrame,
    horizons: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute a univariate model's slope and test score per candidate series, ``horizon`` and ``fold``.

    Each series is split over its own ``n_rows`` months that have a value and a label. ``slope``
    and ``pr_auc`` are null if the training set has only one class or the test set is empty.
    """
    limit_arrow_batch_size(panel.sparkSession)
    candidates = select_series(panel, exclude=settings.not_screened)
    series = collect_series_values(
        candidates.withColumn("value", col("value").cast("double"))
    )

    def collect_labels(horizon: int) -> Column:
        target = col(target_name(horizon))
        label = struct("obs_date", target.cast("tinyint").alias("target"))
        sorted_labels = sort_array(collect_list(when(target.isNotNull(), label)))
        return struct(
            lit(horizon).alias("horizon"), sorted_labels["target"].alias("targets")
        )

    labels = targets.groupBy(*ECONOMY_KEY).agg(
        array(*map(collect_labels, horizons)).alias("labels")
    )

    # Values extend to the calendar's end and labels begin at its start, so slice both to the overlap.
    overlap = col("n_rows")
    aligned = (
        salted_join(series, labels)
        .select(*SERIES_KEY, "values", inline("labels"))
        .withColumn("n_rows", greatest(size("values") - col("horizon"), lit(0)))
        .withColumn("values", F.slice("values", 1, overlap))
        .withColumn(
            "targets", F.slice("targets", size("targets") - overlap + 1, overlap)
        )
    )
    fold_results = _fit_and_score_folds(col("values"), col("targets"), settings.folds)
    return aligned.select(
        "*", posexplode(fold_results).alias("fold", "outcome")
    ).select(
        *SERIES_KEY,
        "horizon",
        "fold",
        overlap.cast("bigint").alias("n_rows"),
        fold_test_size(overlap, settings.folds).cast("bigint").alias("test_rows"),
        "outcome.*",
    )


def summarize_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Aggregate fold scores per series and horizon. The statistics are null if any fold is unscored.

    ``chance`` is the positive rate of the test months, the baseline score of a random classifier.
    """
    aggregations = {
        "mean_pr_auc": avg("pr_auc"),
        "std_pr_auc": stddev_pop("pr_auc"),
        "min_pr_auc": F.min("pr_auc"),
        "stability_gap": greatest(avg("pr_auc") - F.min("pr_auc"), lit(0.0)),
        "chance": try_divide(F.sum("test_positives"), F.sum("test_rows")),
    }
    all_scored = count("pr_auc") == count("*")
    return fold_scores.groupBy(*SERIES_KEY, "horizon", "n_rows").agg(
        *[when(all_scored, value).alias(name) for name, value in aggregations.items()]
    )


def screen(
    panel: DataFrame, targets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen every candidate series at every horizon."""
    return summarize_fold_scores(
        fold_scores(panel, targets, settings.horizons, settings)
    )


def get_ranking_order() -> list[Column]:
    """Return the sort order for screening results: mean score descending, then indicator code."""
    return [F.round("mean_pr_auc", RANKING_DECIMALS).desc(), asc("indicator_code")]


def select_top_series(results: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` series per economy and horizon, with their stability rank among all series.

    The stability rank is computed by counting more stable series, which avoids sorting all of an
    economy's series in one task. ``results`` is read twice and should come from a stored table.
    """
    stability_key = struct(F.round("stability_gap", RANKING_DECIMALS), "indicator_code")
    scored = results.filter(col("mean_pr_auc").isNotNull())
    columns = [
        "score_rank",
        "indicator_code",
        "mean_pr_auc",
        "min_pr_auc",
        "stability_gap",
    ]
    score_window = Window.partitionBy(*RANKING_KEY).orderBy(*get_ranking_order())
    top_series = (
        scored.withColumn("score_rank", row_number().over(score_window))
        .filter(col("score_rank") <= top_n)
        .select(*RANKING_KEY, *columns)
    )
    all_series = scored.select(*RANKING_KEY, stability_key.alias("rival"))
    return (
        salted_join(all_series, top_series, "rival", on=RANKING_KEY)
        .groupBy(*RANKING_KEY, *columns)
        .agg(
            count_if(col("rival") <= stability_key).cast("int").alias("stability_rank")
        )
    )


def compute_pooled_signal_quality(
    panel: DataFrame, targets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ranking metrics per series code across all economies, using raw values as scores."""
    labels = targets.select(
        *MONTH_KEY, col(target_name(settings.horizon)).alias("target")
    )
    labelled_panel = join_month_columns(
        select_series(panel, exclude=settings.not_screened), labels
    )
    scored = labelled_panel.withColumnRenamed("value", "score").filter(
        col("target").isNotNull()
    )
    return metrics.compute_ranking_metrics(scored, ["indicator_code"])
