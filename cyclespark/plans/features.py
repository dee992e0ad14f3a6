"""Feature engineering plans: the monthly panel, labels, screening and collinearity checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclespark.jobs.runs import run_concurrently
from cyclespark.modelling import (
    collinearity,
    feature_choice,
    folds,
    inputs,
    labels,
    screening,
)
from cyclespark.operators import panels
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY
from cyclespark.settings import INVERSION_FLAG, Settings
from cyclespark.sources.folders import materialize
from cyclespark.sources.formats import CSV
from cyclespark.sources.snapshot import Snapshot


def _build_panel_and_targets(
    data: Snapshot, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return (
        panels.monthly_panel(data.observations, settings),
        labels.forward_targets(data.observations, settings),
    )


def monthly_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save all series as a forward-filled month-end panel, then read the panel back."""
    workspace = Workspace(spark, data_dir, output)
    return workspace.risk_store(settings, CSV).save_panel(
        workspace.snapshot.observations
    )


def forward_targets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute each month's warning flag and forward targets, and save the model's labels."""
    workspace = Workspace(spark, data_dir, output)
    targets = materialize(
        labels.forward_targets(workspace.snapshot.observations, settings), "targets"
    )
    workspace.risk_store(settings, CSV).save_labels(targets)
    return targets


def derive_warning_signal(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Derive the warning signal from the unemployment rate, alongside any published value."""
    return labels.derived_signal(Snapshot(spark, data_dir).observations, settings)


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the class balance of the warning flag and each forward target per economy."""
    targets = labels.forward_targets(Snapshot(spark, data_dir).observations, settings)
    return labels.class_balance(
        targets, ["flag", *map(labels.target_name, settings.horizons)]
    )


def screen_indicators(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Screen every candidate series at every horizon, and save the results, panel and labels."""
    workspace = Workspace(spark, data_dir, output)
    return workspace.risk_store(settings).screen(workspace.snapshot.observations)


def screening_fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each screening fold's slope and average precision at the model's horizon."""
    panel, targets = _build_panel_and_targets(Snapshot(spark, data_dir), settings)
    scores = screening.fold_scores(panel, targets, [settings.horizon], settings)
    return scores.filter(col("test_rows") > 0).select(
        *SERIES_KEY, "fold", "train_positives", "test_positives", "slope", "pr_auc"
    )


def screening_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the top five indicators per economy and horizon, with their stability rank."""
    results = screening.screen(
        *_build_panel_and_targets(Snapshot(spark, data_dir), settings), settings
    )
    return screening.select_top_series(materialize(results, "screening"))


def choose_feature_set(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Select each economy's horizon and top-ranked features, covering the four sectors."""
    data = Snapshot(spark, data_dir)
    results = screening.screen(*_build_panel_and_targets(data, settings), settings)
    return feature_choice.select_features(results, data.indicator_groups)


def pooled_signal_quality(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute each indicator's exact average precision and ROC AUC, pooled over all economies."""
    panel, targets = _build_panel_and_targets(Snapshot(spark, data_dir), settings)
    return screening.compute_pooled_signal_quality(panel, targets, settings)


def model_input(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save the candidate panel and labels, then build and save the training table from them."""
    workspace = Workspace(spark, data_dir, output)
    observations = workspace.snapshot.observations
    store = workspace.risk_store(settings, CSV)
    steps = [
        partial(
            store.save_panel, observations, settings.series_behind(settings.candidates)
        ),
        partial(store.save_labels, labels.forward_targets(observations, settings)),
    ]
    run_concurrently(spark, steps)
    return store.save_model_input()


def target_rate_by_inversion(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the positive target rate with and without an inverted yield curve."""
    training_df = inputs.model_input(Snapshot(spark, data_dir).observations, settings)
    return labels.target_rate_by(training_df, INVERSION_FLAG)


def fold_report(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Report the sizes, positive counts and test dates of each economy's walk-forward folds."""
    training_df = inputs.model_input(Snapshot(spark, data_dir).observations, settings)
    splits = folds.walk_forward_splits(
        folds.collect_histories(training_df, columns=[]), settings.folds
    )
    return folds.describe_splits(splits, [*ECONOMY_KEY, "fold"])


def feature_vif(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute variance inflation factors for two feature sets.

    The sets are the model features plus the inversion flag, and all candidate features.
    """
    training_df = inputs.model_input(Snapshot(spark, data_dir).observations, settings)
    feature_sets = {
        "five": settings.features_with_inversion,
        "six": settings.candidates,
    }
    return collinearity.compute_variance_inflation(training_df, feature_sets)


def vif_elimination(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the order in which each economy's candidate features are dropped for collinearity."""
    training_df = inputs.model_input(Snapshot(spark, data_dir).observations, settings)
    return collinearity.eliminate_collinear(training_df, settings.candidates)


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Correlate each series with its economy's model features to identify redundant series."""
    return collinearity.feature_correlations(
        Snapshot(spark, data_dir).observations, settings
    )
