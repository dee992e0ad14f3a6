"""Models with a separate horizon and feature set for each economy.

Each economy's features are mapped to numbered *slot* columns in name order. Checks and fits
written for a fixed schema can then process all economies at once and still break ties by feature
name. Unused slots are constant, so they do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
)

from cyclespark.functions.dates import month_end
from cyclespark.functions.numbers import flag_below, sigmoid
from cyclespark.modelling import collinearity, folds, logistic, metrics
from cyclespark.modelling.feature_choice import FEATURE_SET_SIZE
from cyclespark.modelling.labels import forward_label, target_name
from cyclespark.operators.panels import get_calendar_bounds
from cyclespark.operators.selection import select_series, union_by_name
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, INVERSION_FLAG, Settings
from cyclespark.sources.folders import materialize

SLOT_COLUMNS = [f"slot_{index:02d}" for index in range(FEATURE_SET_SIZE + 1)]
KEPT = "kept"

FEATURE_SCHEMA = "economy_id bigint, horizon int, feature string, slot int"
INPUT_SCHEMA = (
    "economy_id bigint, obs_date date, is_held_out boolean, target int, "
    + ", ".join(f"{slot} double" for slot in SLOT_COLUMNS)
)
OUTCOME_SCHEMA = f"{FEATURE_SCHEMA}, outcome string"
MODEL_SCHEMA = f"{logistic.MODEL_SCHEMA}, horizon int"


def mark_holdout_targets(
    targets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each economy's last months in ``labels.forward_targets`` with ``is_held_out``.

    Training labels are recomputed without the holdout months to prevent leakage.
    """
    newest_first = Window.partitionBy(*ECONOMY_KEY).orderBy(desc("obs_date"))
    test_size = folds.fold_test_size(
        count("*").over(Window.partitionBy(*ECONOMY_KEY)), settings.folds
    )
    flagged_df = targets.withColumn(
        "is_held_out", row_number().over(newest_first) <= test_size
    )
    label_cols = {
        target_name(h): forward_label(col("flag"), h) for h in settings.horizons
    }
    train_df = flagged_df.filter("NOT is_held_out").withColumns(label_cols)
    return union_by_name([train_df, flagged_df.filter("is_held_out")]).select(
        *MONTH_KEY, "is_held_out", *label_cols
    )


def exclude_holdout_months(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove the months held out by :func:`mark_holdout_targets` from the panel."""
    cutoffs = (
        targets.filter("NOT is_held_out")
        .groupBy(*ECONOMY_KEY)
        .agg(F.max("obs_date").alias("end"))
    )
    # Materialize the cutoffs (one per economy) so Spark knows whether it can broadcast them
    # instead of shuffling the panel.
    joined_df = panel.join(materialize(cutoffs, "ends"), ECONOMY_KEY)
    return joined_df.filter(col("obs_date") <= col("end")).select(panel.columns)


def build_initial_features(selected_features: DataFrame) -> DataFrame:
    """Assign slots to the features from ``feature_choice.select_features`` and the inversion flag."""
    names = array_union(collect_list("indicator_code"), lit([INVERSION_FLAG]))
    return (
        selected_features.groupBy(*ECONOMY_KEY, "horizon")
        .agg(sort_array(names).alias("names"))
        .select(*ECONOMY_KEY, "horizon", posexplode("names").alias("slot", "feature"))
    )


def model_input(
    panel: DataFrame,
    targets: DataFrame,
    features: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the months that have all of their economy's features and a label at its horizon."""
    slot_cols = [
        coalesce(F.max(when(col("slot") == index, col("value"))), lit(0.0)).alias(slot)
        for index, slot in enumerate(SLOT_COLUMNS)
    ]
    label_cols = [
        when(col("horizon") == h, col(target_name(h))) for h in settings.horizons
    ]
    return (
        _join_feature_values(panel, features, settings)
        .groupBy(*MONTH_KEY, "horizon")
        .agg(bool_and(col("value").isNotNull()).alias("is_complete"), *slot_cols)
        # Force a sort-merge join: stored labels compress to a few bits per month, so Spark
        # would broadcast them regardless of row count.
        .join(targets.hint("merge"), MONTH_KEY)
        .withColumn("target", coalesce(*label_cols))
        .filter("is_complete AND target IS NOT NULL")
    )


def prune_features(
    input_df: DataFrame, features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Determine each feature's pruning ``outcome`` from the training rows of the model input.

    The outcome is ``constant``, ``collinear``, ``wrong_sign`` or ``kept``. Signs are checked after
    constant and collinear features are dropped, and only for the standard model's features and the
    inversion flag.
    """
    collinearity_df = collinearity.eliminate_collinear(
        input_df.filter("NOT is_held_out"), SLOT_COLUMNS
    ).select(
        *ECONOMY_KEY,
        (array_position(lit(SLOT_COLUMNS), col("feature")) - 1).alias("slot"),
        col("dropped_in_round").alias("inflated_in"),
    )
    checked_df = features.join(collinearity_df, [*ECONOMY_KEY, "slot"])

    expected_signs = [
        when(col("feature") == name, logistic.expected_sign(name, settings))
        for name in settings.features_with_inversion
    ]
    per_economy_df = checked_df.groupBy(*ECONOMY_KEY).agg(
        _collect_by_slot(coalesce(*expected_signs), 0).alias("signs"),
        _collect_by_slot(isnull("inflated_in"), False).alias("used"),
    )
    rounds = logistic.sign_elimination_rounds(SLOT_COLUMNS, col("signs"), col("used"))[
        "dropped_in_round"
    ]
    sign_check_df = (
        _build_training_splits(input_df)
        .join(per_economy_df, ECONOMY_KEY)
        .select(*ECONOMY_KEY, posexplode(rounds).alias("slot", "wrong_in"))
    )
    outcome = (
        when(col("inflated_in") == 0, "constant")
        .when(col("inflated_in") > 0, "collinear")
        .when(col("wrong_in") > 0, "wrong_sign")
        .otherwise(KEPT)
    )
    return checked_df.join(sign_check_df, [*ECONOMY_KEY, "slot"]).withColumn(
        "outcome", outcome
    )


def train(input_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit each economy's model on its retained features and return a model table with ``horizon``."""
    retained_df = outcomes.filter(col("outcome") == KEPT)
    slot_masks = retained_df.groupBy(*ECONOMY_KEY).agg(
        _collect_by_slot(lit(True), False).alias("used")
    )
    fitted_df = logistic.fit(
        _build_training_splits(input_df).join(slot_masks, ECONOMY_KEY),
        SLOT_COLUMNS,
        col("used"),
    )
    param_cols = {
        name: col("model")[name][col("slot")] for name in logistic.PER_FEATURE
    }
    return fitted_df.join(retained_df, ECONOMY_KEY).withColumns(
        {**param_cols, "intercept": col("model.intercept")}
    )


def predict(
    panel: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ``score`` and ``predicted_probability`` for each month with all of its model's features."""
    term = col("coefficient") * (col("value") - col("mean")) / col("scale")
    # Sum in sorted order so that months with identical features get exactly equal scores.
    score = aggregate(
        sort_array(collect_list(term)), F.max("intercept"), lambda acc, x: acc + x
    )
    return (
        _join_feature_values(panel, models, settings)
        .groupBy(*MONTH_KEY)
        .agg(when(count("value") == count("*"), score).alias("score"))
        .dropna(subset="score")
        .withColumn("predicted_probability", sigmoid(col("score")))
    )


def report(
    input_df: DataFrame, outcomes: DataFrame, models: DataFrame, scores: DataFrame
) -> DataFrame:
    """Report each initial feature's outcome and the holdout metrics for every economy with a model."""
    holdout_df = input_df.filter("is_held_out").join(scores.hint("merge"), MONTH_KEY)
    metrics_df = metrics.evaluate(holdout_df, ECONOMY_KEY)
    feature_key = [*ECONOMY_KEY, "feature"]
    return (
        outcomes.join(
            models.select(*ECONOMY_KEY, "intercept", "train_rows").distinct(),
            ECONOMY_KEY,
        )
        .join(models.select(*feature_key, "coefficient"), feature_key, "left")
        .join(metrics_df, ECONOMY_KEY, "left")
        .fillna(0, ["test_rows"])
        .select(
            *feature_key,
            *["outcome", "coefficient", "horizon", "intercept", "train_rows"],
            *["test_rows", "pr_auc", "roc_auc", "brier_score"],
        )
    )


def _join_feature_values(
    panel: DataFrame, features: DataFrame, settings: Settings
) -> DataFrame:
    """Join each row of ``features`` to its ``value`` in every month of its economy."""
    months_df = (
        get_calendar_bounds(panel)
        .withColumn("month", explode(sequence("first_month", "last_month")))
        .select(*ECONOMY_KEY, month_end("month").alias("obs_date"))
    )
    curve_df = union_by_name([select_series(panel, [settings.curve]), months_df])
    inversion_df = curve_df.groupBy(*MONTH_KEY).agg(
        lit(INVERSION_FLAG).alias("indicator_code"),
        flag_below(F.max("value"), 0).alias("value"),
    )
    values_df = union_by_name(
        [select_series(panel, exclude=[INVERSION_FLAG]), inversion_df]
    ).select(
        *MONTH_KEY, col("indicator_code").alias("feature"), col("value").cast("double")
    )
    return values_df.join(features, [*ECONOMY_KEY, "feature"])


def _collect_by_slot(value: Column, default: object) -> Column:
    """Aggregate ``value`` over an economy's features into an array indexed by slot."""
    slot_values = (
        F.max(when(col("slot") == index, value)) for index in range(len(SLOT_COLUMNS))
    )
    return array(*[coalesce(slot_value, lit(default)) for slot_value in slot_values])


def _build_training_splits(input_df: DataFrame) -> DataFrame:
    histories = folds.collect_histories(
        input_df.filter("NOT is_held_out"), SLOT_COLUMNS
    )
    return histories.withColumnRenamed("months", "train").filter(
        folds.has_both_classes("train")
    )
