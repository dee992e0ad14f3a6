"""Per-economy feature selection, pruning and training in one run that persists every stage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cyclespark.jobs.risk import RiskStore
from cyclespark.jobs.runs import Run, run_concurrently
from cyclespark.modelling import feature_choice, labels, screening, tailored
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.folders import Folder, materialize
from cyclespark.sources.tables import Table
from cyclespark.sources.warehouse import Warehouse


class FeatureSelectionStore:
    """Tables of a feature selection run.

    The panel, screening, scores and ``unfitted`` tables live in ``common``, a ``RiskStore``.
    """

    def __init__(self, folder: Folder, settings: Settings = DEFAULT_SETTINGS) -> None:
        base_schema = "economy_id bigint, obs_date date, is_held_out boolean"
        target_fields = "".join(
            f", {labels.target_name(horizon)} int" for horizon in settings.horizons
        )
        self.common = RiskStore(folder, settings)
        self.labels = Table(folder / "split_labels", base_schema + target_fields)
        self.features = Table(folder / "chosen_features", tailored.FEATURE_SCHEMA)
        self.model_input = Table(folder / "chosen_input", tailored.INPUT_SCHEMA)
        self.outcomes = Table(folder / "feature_outcomes", tailored.OUTCOME_SCHEMA)
        self.models = Table(folder / "chosen_models", tailored.MODEL_SCHEMA)


def train_on_chosen_features(
    observations: DataFrame,
    groups: DataFrame,
    output: Folder,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Screen, select and prune features, then train and evaluate a model per economy.

    Each economy's earlier months are the training set and its later months are the holdout set.
    Stages are saved in ``output`` as a :class:`FeatureSelectionStore`. Returns ``tailored.report``.
    """
    store = FeatureSelectionStore(output, settings)
    split_labels = tailored.mark_holdout_targets(
        labels.forward_targets(observations, settings), settings
    )
    steps = [
        partial(store.common.save_panel, observations),
        partial(store.labels.replace, split_labels),
    ]
    panel, targets = run_concurrently(output.spark, steps)

    training_data = tailored.exclude_holdout_months(panel, targets), targets.filter(
        "NOT is_held_out"
    )
    screening_df = materialize(screening.screen(*training_data, settings), "screening")
    store.common.save_screening(screening_df)
    selected_features = feature_choice.select_features(screening_df, groups)
    features = store.features.replace(
        tailored.build_initial_features(selected_features)
    )
    input_df = store.model_input.replace(
        tailored.model_input(panel, targets, features, settings)
    )
    outcomes = store.outcomes.replace(
        tailored.prune_features(input_df, features, settings)
    )
    models = store.models.replace(tailored.train(input_df, outcomes))
    scores = materialize(tailored.predict(panel, models, settings), "scores")
    store.common.scores.replace(scores)

    reason = when(col("input_rows") == 0, "nothing_to_choose").otherwise(
        "no_feature_kept"
    )
    store.common.list_unfitted(targets, models, input_df, reason)
    return tailored.report(input_df, outcomes, models, scores)


def publish(
    warehouse: Warehouse, model_store: FeatureSelectionStore, run: Run
) -> DataFrame:
    """Score the current warehouse data with the saved models and overwrite its probabilities."""
    run_store = RiskStore(run.folder, model_store.common.settings)
    panel = run_store.save_panel(warehouse.observations.read())
    scores = run_store.scores.replace(
        tailored.predict(panel, model_store.models.read(), run_store.settings)
    )
    warehouse.probabilities.replace(scores)
    return scores
