"""Train, evaluate and publish the recession risk model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclespark.jobs import tailored
from cyclespark.jobs.merge import merge_observations
from cyclespark.jobs.risk import RiskStore, refresh_risk, rescore, train_models
from cyclespark.jobs.runs import run_concurrently
from cyclespark.modelling import evaluation, inputs, logistic, metrics, pooled
from cyclespark.operators import regimes
from cyclespark.operators.ordering import get_latest_records
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import Settings
from cyclespark.sources.folders import materialize
from cyclespark.sources.snapshot import Snapshot


def _load_model_input(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return inputs.model_input(Snapshot(spark, data_dir).observations, settings)


def _build_panel_and_models(
    observations: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Build the wide feature panel and train the models on it, scanning the observations once."""
    panel = materialize(
        inputs.build_input_panel(observations, settings), "input-months"
    )
    feature_cols = inputs.feature_columns(settings.series_behind(settings.features))
    models = logistic.train(inputs.build_model_input(panel, settings), settings)
    return panel.select(*MONTH_KEY, *feature_cols), models


def train_recession_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save the model input, fit a model per economy, and save its scaling and coefficients."""
    workspace = Workspace(spark, data_dir, output)
    observations = workspace.snapshot.observations
    store = workspace.risk_store(settings)
    store.model_input.replace(inputs.model_input(observations, settings))
    return store.train(economies=observations)


def model_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Rank each economy's coefficients in ascending order and check their signs."""
    models = logistic.train(_load_model_input(spark, data_dir, settings), settings)
    return logistic.rank_coefficients(models, settings)


def evaluate_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute each economy's evaluation metrics on the holdout set (its most recent months)."""
    predictions = evaluation.score_holdout(
        _load_model_input(spark, data_dir, settings), settings
    )
    return metrics.evaluate(predictions, ECONOMY_KEY)


def holdout_curves(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute each economy's ROC and precision-recall curves on the holdout set."""
    predictions = evaluation.score_holdout(
        _load_model_input(spark, data_dir, settings), settings
    )
    return metrics.compute_roc_pr_curves(predictions, ECONOMY_KEY)


def probability_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare holdout probabilities with the observed warning rate across all economies."""
    predictions = evaluation.score_holdout(
        _load_model_input(spark, data_dir, settings), settings
    )
    return metrics.compute_calibration(predictions)


def compare_feature_sets(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare the baseline, baseline-plus-inversion and full feature sets on one holdout set."""
    feature_sets = {
        "four": settings.features,
        "five": settings.features_with_inversion,
        "six": settings.candidates,
    }
    input_df = _load_model_input(spark, data_dir, settings)
    return evaluation.compare_feature_sets(input_df, feature_sets, settings).select(
        *ECONOMY_KEY,
        "feature_set",
        "pr_auc",
        "roc_auc",
        "brier_score",
        "inversion_coefficient",
    )


def compare_horizons(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Evaluate a model per forecast horizon to weigh lead time against predictive power."""
    keys = [*ECONOMY_KEY, "horizon"]
    input_df = inputs.model_input_by_horizon(
        Snapshot(spark, data_dir).observations, settings
    )
    predictions = evaluation.score_holdout(input_df, settings, keys)
    return metrics.evaluate(predictions, [*keys, "train_rows"]).select(
        *keys, "train_rows", "test_rows", "test_positives", "pr_auc", "roc_auc"
    )


def cross_validate_with_gap(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run walk-forward cross-validation with and without a gap that prevents label leakage."""
    input_df = _load_model_input(spark, data_dir, settings)
    return evaluation.cross_validate(input_df, (0, settings.horizon), settings).select(
        *ECONOMY_KEY, "gap", "fold", "train_rows", "pr_auc", "brier_score"
    )


def sign_check_elimination(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's elimination order for features with an unexpected coefficient sign."""
    input_df = _load_model_input(spark, data_dir, settings)
    return logistic.eliminate_wrong_signs(
        input_df, settings.features_with_inversion, settings
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return out-of-sample probabilities from a walk-forward backtest with yearly retraining."""
    return evaluation.backtest(_load_model_input(spark, data_dir, settings), settings)


def recession_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Report which recessions the walk-forward backtest predicted, and with what lead time."""
    recession_starts = regimes.get_recession_starts(
        Snapshot(spark, data_dir).observations, settings
    )
    backtest = walk_forward_backtest(spark, data_dir, settings)
    return evaluation.evaluate_recession_warnings(
        backtest, recession_starts, settings.horizon
    )


def pooled_recession_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit one model on all economies, save it with per-economy scaling, and return a summary."""
    training_result = pooled.train(
        _load_model_input(spark, data_dir, settings), settings
    )
    Workspace(spark, data_dir, output).risk_store(settings).models.replace(
        training_result.models
    )
    return training_result.summary


def train_on_chosen_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Select and prune features per economy, then fit each model and evaluate it out of sample."""
    workspace = Workspace(spark, data_dir, output)
    snapshot = workspace.snapshot
    return tailored.train_on_chosen_features(
        snapshot.observations, snapshot.indicator_groups, workspace.output, settings
    )


def publish_probabilities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Score the saved panel with the saved models, publishing twice to exercise idempotency."""
    workspace = Workspace(spark, data_dir, output)
    observations = workspace.snapshot.observations
    store = workspace.risk_store(settings)
    warehouse = workspace.empty_warehouse()
    models = logistic.train(inputs.model_input(observations, settings), settings)
    steps = [
        partial(
            store.save_panel, observations, settings.series_behind(settings.features)
        ),
        partial(store.models.replace, models),
        warehouse.declare,
    ]
    run_concurrently(spark, steps)
    store.publish(warehouse.probabilities)
    return store.publish(warehouse.probabilities)


def rescore_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train and publish, merge the updates, then rescore twice using only the saved files."""
    workspace = Workspace(spark, data_dir, output)
    warehouse = workspace.working_copy()
    store = workspace.risk_store(settings)
    train_models(warehouse.observations.read(), store)
    store.publish(warehouse.probabilities)
    merge_observations(warehouse, workspace.snapshot.updates, workspace.new_run())
    rescore(
        workspace.working_copy(), workspace.risk_store(settings), workspace.new_run()
    )
    return rescore(
        workspace.working_copy(), workspace.risk_store(settings), workspace.new_run()
    )


def probabilities_with_regime(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Join each economy's probability history to its actual business cycle episodes."""
    observations = Snapshot(spark, data_dir).observations
    panel, models = _build_panel_and_models(observations, settings)
    predictions = logistic.predict(panel, models, settings).select(
        *MONTH_KEY, "predicted_probability"
    )
    return regimes.tag_regime(
        predictions, regimes.build_episodes(observations, settings), ECONOMY_KEY
    )


def current_risk(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's latest predicted probability with its input values."""
    panel, models = _build_panel_and_models(
        Snapshot(spark, data_dir).observations, settings
    )
    latest_predictions = logistic.predict(
        get_latest_records(panel, ECONOMY_KEY), models, settings
    )
    return latest_predictions.select(
        *MONTH_KEY, "predicted_probability", *panel.drop(*MONTH_KEY).columns
    )


def risk_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute each feature's signed contribution to each economy's current risk."""
    panel, models = _build_panel_and_models(
        Snapshot(spark, data_dir).observations, settings
    )
    return logistic.explain(get_latest_records(panel, ECONOMY_KEY), models, settings)


def refresh_risk_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Merge the updates, retrain and republish, stopping after training and then resuming."""
    workspace = Workspace(spark, data_dir)
    updates = workspace.snapshot.updates
    run = workspace.new_run()
    refresh_risk(workspace.working_copy(), updates, run, settings, until="train")
    refresh_risk(workspace.working_copy(), updates, run, settings)
    return RiskStore(run.folder, settings).scores.read()
