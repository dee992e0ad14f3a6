"""Recession risk pipeline, from observations to published probabilities, with persisted stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, struct, when

from cyclespark.jobs.merge import merge_observations
from cyclespark.jobs.runs import Run, run_concurrently
from cyclespark.modelling import inputs, labels, logistic, pooled, screening
from cyclespark.modelling.folds import fold_test_size
from cyclespark.operators import panels
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.folders import Folder, materialize
from cyclespark.sources.formats import CSV, PARQUET, FileFormat
from cyclespark.sources.tables import Table
from cyclespark.sources.warehouse import Warehouse

PANEL_SCHEMA = (
    "economy_id bigint, indicator_code string, obs_date date, value decimal(14,4)"
)
LABEL_SCHEMA = "economy_id bigint, obs_date date, target int"
UNFITTED_SCHEMA = "economy_id bigint, input_rows bigint, reason string"
SCORE_SCHEMA = "economy_id bigint, obs_date date, predicted_probability double"


class RiskStore:
    """Stage tables of the risk model. Each stage is built from upstream ones and overwritten.

    ``stage_format`` is the file format of the panel, the labels and the model input. CSV is easier
    to inspect manually; Parquet lets downstream stages skip the series they do not need.
    """

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULT_SETTINGS,
        stage_format: FileFormat = PARQUET,
    ) -> None:
        self.settings = settings
        self.panel = Table(folder / "panel", PANEL_SCHEMA, file_format=stage_format)
        self.labels = Table(folder / "labels", LABEL_SCHEMA, file_format=stage_format)
        self.model_input = Table(
            folder / "model_input",
            inputs.input_schema(settings),
            file_format=stage_format,
        )
        self.screening = Table(
            folder / "screening", screening.RESULT_SCHEMA, file_format=CSV
        )
        self.models = Table(folder / "models", logistic.MODEL_SCHEMA)
        self.unfitted = Table(folder / "unfitted", UNFITTED_SCHEMA)
        self.scores = Table(folder / "scores", SCORE_SCHEMA)

    def save_panel(
        self, observations: DataFrame, codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Save the monthly panel for the given series codes (all series by default)."""
        panel = self.panel.replace(
            panels.monthly_panel(observations, self.settings, codes)
        )
        return _fill_null_codes(panel)

    def save_labels(self, targets: DataFrame) -> DataFrame:
        """Save the labels for the model's horizon from the output of ``labels.forward_targets``."""
        label_col = labels.target_name(self.settings.horizon)
        return self.labels.replace(targets.withColumnRenamed(label_col, "target"))

    def screen(self, observations: DataFrame) -> DataFrame:
        """Save the panel and labels, run screening, and save the results ranked per economy."""
        targets = labels.forward_targets(observations, self.settings)
        steps = [
            partial(self.save_panel, observations),
            partial(materialize, targets, "targets"),
        ]
        panel, targets = run_concurrently(observations.sparkSession, steps)
        self.save_labels(targets)
        return self.save_screening(screening.screen(panel, targets, self.settings))

    def save_screening(self, results: DataFrame) -> DataFrame:
        """Save screening results sorted by economy, best mean score first."""
        sorted_df = results.orderBy(
            *ECONOMY_KEY, *screening.get_ranking_order(), "horizon"
        )
        return _fill_null_codes(self.screening.replace(sorted_df))

    def save_model_input(self) -> DataFrame:
        """Align the saved panel and labels by month, and save the complete rows."""
        input_df = inputs.align_model_input(
            self.panel.read(), self.labels.read(), self.settings
        )
        return self.model_input.replace(input_df)

    def train(self, economies: DataFrame) -> DataFrame:
        """Fit and save the models, and record which ``economies`` could not be fitted and why."""
        input_df = self.model_input.read()
        models = self.models.replace(logistic.train(input_df, self.settings))
        row_count = col("input_rows")
        reason = (
            when(row_count == 0, "no_complete_months")
            .when(fold_test_size(row_count, self.settings.folds) == 0, "too_few_months")
            .otherwise("one_class")
        )
        self.list_unfitted(economies, models, input_df, reason)
        return models

    def train_pooled(self) -> DataFrame:
        """Fit one pooled model, save it with per-economy scaling, and return its summary."""
        result = pooled.train(self.model_input.read(), self.settings)
        self.models.replace(result.models)
        return result.summary

    def list_unfitted(
        self,
        economies: DataFrame,
        models: DataFrame,
        input_df: DataFrame,
        reason: Column,
    ) -> None:
        """Save the economies that have no model. ``reason`` may reference ``input_rows``."""
        self.unfitted.replace(
            economies.select(*ECONOMY_KEY)
            .distinct()
            .join(models, ECONOMY_KEY, "left_anti")
            .join(
                input_df.groupBy(*ECONOMY_KEY).agg(count("*").alias("input_rows")),
                ECONOMY_KEY,
                "left",
            )
            .fillna(0, ["input_rows"])
            .withColumn("reason", reason)
        )

    def scored_months(self, models: DataFrame | None = None) -> DataFrame:
        """Score the saved panel's monthly features with ``models`` (the saved ones by default)."""
        codes = self.settings.series_behind(self.settings.features)
        wide_df = panels.pivot_wide(self.panel.read(), codes)
        models = self.models.read() if models is None else models
        return logistic.predict(wide_df, models, self.settings)

    def publish(
        self, probabilities: Table, models: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the table with :meth:`scored_months` and return the unrounded scores."""
        scores = self.scores.replace(self.scored_months(models))
        probabilities.replace(scores)
        return scores


def _fill_null_codes(csv_df: DataFrame) -> DataFrame:
    """Restore empty series codes, which CSV reads back as null. A real code is never null."""
    return csv_df.fillna("", ["indicator_code"])


def train_models(
    observations: DataFrame, store: RiskStore, use_pooling: bool = False
) -> DataFrame:
    """Save the panel, labels and model input, then train per-economy models or one pooled model."""
    targets = labels.forward_targets(observations, store.settings)
    steps = [
        partial(store.save_panel, observations),
        partial(store.save_labels, targets),
    ]
    run_concurrently(observations.sparkSession, steps)
    store.save_model_input()
    return (
        store.train_pooled()
        if use_pooling
        else store.train(economies=store.labels.read())
    )


def rescore(warehouse: Warehouse, model_store: RiskStore, run: Run) -> DataFrame:
    """Score the current warehouse data with a previous run's models and republish the results.

    No models are fitted, and ``model_store`` is not modified. Returns every scored month with its
    ``previous_probability`` and its ``change``: ``new``, ``revised`` if a feature's value differs
    from the saved panel's, or ``same``.
    """
    if not model_store.models.is_written():
        raise FileNotFoundError(f"{model_store.models.folder.path} holds no models")
    codes = model_store.settings.series_behind(model_store.settings.features)
    run_store = RiskStore(run.folder, model_store.settings)
    run_store.save_panel(warehouse.observations.read(), codes)
    run_store.publish(warehouse.probabilities, model_store.models.read())

    feature_values = struct(*inputs.feature_columns(codes))
    previous_scores = model_store.scored_months().select(
        *MONTH_KEY,
        col("predicted_probability").alias("previous_probability"),
        feature_values.alias("previous_values"),
    )
    change_type = (
        when(isnull("previous_probability"), "new")
        .when(feature_values.eqNullSafe(col("previous_values")), "same")
        .otherwise("revised")
    )
    return (
        run_store.scored_months(model_store.models.read())
        .join(previous_scores, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            "predicted_probability",
            "previous_probability",
            change_type.alias("change"),
        )
    )


def refresh_risk(
    warehouse: Warehouse,
    updates: DataFrame,
    run: Run,
    settings: Settings = DEFAULT_SETTINGS,
    until: str | None = None,
) -> list[str]:
    """Merge the updates, rebuild panel and labels, retrain, and republish the probabilities.

    The stages are saved as a :class:`RiskStore` in the run's folder. Returns the stages completed
    by this call; ``until`` names the last stage to run. Calling again with the same run resumes it.
    The previous probabilities remain published until the final stage.
    """
    store = RiskStore(run.folder, settings)
    observations = warehouse.observations
    stages = {
        "merge": lambda: merge_observations(warehouse, updates, run),
        "panel": lambda: store.save_panel(observations.read()),
        "labels": lambda: store.save_labels(
            labels.forward_targets(store.panel.read(), settings)
        ),
        "model_input": store.save_model_input,
        "train": lambda: store.train(economies=warehouse.indicators.read()),
        "publish": lambda: store.publish(warehouse.probabilities),
    }
    return run.advance(stages, until)
