"""Fit, store and apply one logistic regression model per split.

Features are standardised by their training mean and population standard deviation (1 if constant),
and class weights are balanced. The model minimises the weighted log loss plus an L2 penalty of half
the sum of squared coefficients; the intercept is not penalised. Feature values with more than the
warehouse's four decimal places are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from cyclespark.functions.numbers import sigmoid
from cyclespark.modelling import folds, solvers
from cyclespark.modelling.inputs import feature_columns, feature_value
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings

MODEL_SCHEMA = """
    economy_id bigint, feature string, train_rows bigint, mean double, scale double,
    coefficient double, intercept double
"""
# Per-feature array fields of the ``model`` struct, which also holds a scalar ``intercept``.
PER_FEATURE = ("mean", "scale", "coefficient")
# Tolerance for sign checks: the sign of a coefficient this small is not meaningful.
NEGLIGIBLE_COEFFICIENT = 1e-6


def fit(
    splits: DataFrame, features: Sequence[str], feature_mask: Column | None = None
) -> DataFrame:
    """Fit a ``model`` to each split, replacing the ``train`` array with its row count.

    ``feature_mask`` is an optional array of one boolean per feature; features marked false get
    coefficient 0. The intercept and coefficients are null if the training data lacks a class.
    """
    columns = feature_columns(features)
    num_features = len(columns)

    @arrow_udf(
        "intercept double, " + ", ".join(f"{n} array<double>" for n in PER_FEATURE)
    )
    def fit_logistic(train: pa.Array, feature_mask: pa.Array) -> pa.Array:
        offsets, lengths = solvers.get_offsets_and_lengths(train)
        scaled_values, is_positive = solvers.unpack(train, columns)
        is_enabled = (
            feature_mask.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_features, 1)
        )

        intercept = np.empty(len(train))
        params = {name: np.empty((len(train), num_features)) for name in PER_FEATURE}
        for batch in solvers.iter_fit_batches(lengths):
            idx, mask = solvers.build_padded_indices(offsets[batch], lengths[batch])
            model = solvers.fit(
                scaled_values[:, idx].swapaxes(0, 1) * is_enabled[batch],
                is_positive[idx],
                mask,
            )
            intercept[batch] = model["intercept"]
            for name, param in params.items():
                param[batch] = model[name]
        list_arrays = [
            solvers.to_list_array(
                pa.array(param.ravel(), from_pandas=True), num_features
            )
            for param in params.values()
        ]
        return pa.StructArray.from_arrays(
            [pa.array(intercept, from_pandas=True), *list_arrays],
            ["intercept", *params],
        )

    model_cols = {
        "train_rows": size("train").cast("bigint"),
        "model": fit_logistic(
            "train",
            lit([True] * num_features) if feature_mask is None else feature_mask,
        ),
    }
    return splits.withColumns(model_cols).drop("train")


def z_scores(values: Sequence[Column], scaling: Column) -> list[Column]:
    """Standardise feature values using the ``mean`` and ``scale`` arrays of a struct."""
    return [
        (value - scaling["mean"][i]) / scaling["scale"][i]
        for i, value in enumerate(values)
    ]


def log_odds(values: Sequence[Column]) -> Column:
    """Compute the log-odds for the given feature values using the row's ``model``."""
    model = col("model")
    terms = (model["coefficient"][i] * z for i, z in enumerate(z_scores(values, model)))
    return sum(terms, model["intercept"])


def score_test_months(fitted_splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per test month of each fitted split, with its log-odds as ``score``."""
    test_months = fitted_splits.select("*", inline("test")).drop("test")
    return test_months.withColumn(
        "score", log_odds([col(name) for name in feature_columns(features)])
    )


def training_splits(
    df: DataFrame,
    features: Sequence[str],
    settings: Settings,
    keys: Sequence[str] = ECONOMY_KEY,
) -> DataFrame:
    """Return the hold-out split for each model input key whose training data has both classes."""
    splits = folds.holdout_split(
        folds.collect_histories(df, feature_columns(features), keys), settings.folds
    )
    return splits.where(folds.has_both_classes("train"))


def to_model_table(fitted_splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert fitted models to their storage format: one row per economy and feature."""
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            *[col("model")[name][index].alias(name) for name in PER_FEATURE],
        )
        for index, feature in enumerate(features)
    ]
    return fitted_splits.select("*", inline(F.array(*feature_structs))).select(
        *ECONOMY_KEY, "feature", "train_rows", *PER_FEATURE, "model.intercept"
    )


def train(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Train each economy's risk model, excluding the hold-out months, and return a model table."""
    features = settings.features
    return to_model_table(
        fit(training_splits(df, features, settings), features), features
    )


def expected_sign(feature: str, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Return -1 if an increase in the feature is expected to lower the risk, else 1."""
    return -1 if feature in settings.risk_lowering else 1


def rank_coefficients(
    models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each model's coefficients in ascending order and check them against the expected sign."""
    coefficient = col("coefficient")
    rank_window = Window.partitionBy(*ECONOMY_KEY).orderBy(
        F.round(coefficient, 9), "feature"
    )
    expected = when(col("feature").isin(list(settings.risk_lowering)), -1).otherwise(1)
    return models.select(
        *ECONOMY_KEY,
        row_number().over(rank_window).alias("position"),
        "feature",
        coefficient,
        exp(coefficient).alias("odds_ratio"),
        (expected * coefficient >= -NEGLIGIBLE_COEFFICIENT).alias("has_expected_sign"),
    )


def join_models(
    months: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each economy's ``model`` to the rows of a wide panel that have no missing features."""

    def collect_param(name: str) -> Column:
        values = [
            F.max(when(col("feature") == f, col(name))) for f in settings.features
        ]
        return F.array(*values).alias(name)

    model = struct(
        F.max("intercept").alias("intercept"), *map(collect_param, PER_FEATURE)
    )
    for feature in settings.features:
        months = months.where(feature_value(feature, settings).isNotNull())
    return months.join(
        models.groupBy(*ECONOMY_KEY).agg(model.alias("model")), ECONOMY_KEY
    )


def predict(
    months: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``predicted_probability`` to a wide panel using a model table, without refitting.

    Months with a missing feature and economies without a model are dropped.
    """
    values = [feature_value(feature, settings) for feature in settings.features]
    return join_models(months, models, settings).select(
        *months.columns, sigmoid(log_odds(values)).alias("predicted_probability")
    )


def explain(
    months: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose the log-odds of :func:`predict` into the intercept and one row per feature."""
    values = [feature_value(feature, settings) for feature in settings.features]
    contributions = [
        struct(
            lit(feature).alias("feature"),
            value.cast("double").alias("value"),
            z_score.alias("z_score"),
            (col("model.coefficient")[index] * z_score).alias("contribution"),
        )
        for index, (feature, value, z_score) in enumerate(
            zip(settings.features, values, z_scores(values, col("model")))
        )
    ]
    return join_models(months, models, settings).select(
        *MONTH_KEY, inline(F.array(*contributions)), "model.intercept"
    )


def eliminate_wrong_signs(
    df: DataFrame, features: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run backward elimination on each economy's model until no coefficient has the wrong sign.

    A sign is wrong if it contradicts ``settings.risk_lowering``. Each round drops the feature with
    the largest such coefficient (the last by name on ties) and refits. Returns one row per economy
    and feature, with ``dropped_in_round`` (null if kept) and the ``coefficient`` from the last fit
    that included the feature.
    """
    sorted_features = sorted(features)
    signs = lit([expected_sign(name, settings) for name in sorted_features])
    results = sign_elimination_rounds(
        sorted_features, signs, lit([True] * len(sorted_features))
    )
    return training_splits(df, sorted_features, settings).select(
        *ECONOMY_KEY, inline(results)
    )


def sign_elimination_rounds(
    features: Sequence[str], signs: Column, feature_mask: Column
) -> Column:
    """Return the :func:`eliminate_wrong_signs` results for a split's ``train`` months as an array.

    ``signs`` and ``feature_mask`` are arrays with one element per feature. A sign of 0 is
    unconstrained, features marked false are excluded, and ties drop the last one in ``features``.
    """
    columns = feature_columns(features)
    num_features = len(features)

    @arrow_udf(
        "array<struct<feature string, dropped_in_round int, coefficient double>>"
    )
    def eliminate(train: pa.Array, signs: pa.Array, feature_mask: pa.Array) -> pa.Array:
        offsets, lengths = solvers.get_offsets_and_lengths(train)
        scaled_values, is_positive = solvers.unpack(train, columns)
        expected_signs, is_enabled = (
            array.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features)
            for array in (signs, feature_mask)
        )

        drop_round = np.zeros((len(train), num_features), dtype=np.int32)
        coefficient = np.zeros((len(train), num_features))
        for batch in solvers.iter_fit_batches(lengths):
            for round_number in range(1, num_features + 1):
                idx, mask = solvers.build_padded_indices(offsets[batch], lengths[batch])
                is_active = is_enabled[batch] & (drop_round[batch] == 0)
                active_values = (
                    scaled_values[:, idx].swapaxes(0, 1) * is_active[:, :, None]
                )
                fitted_coefs = solvers.fit(active_values, is_positive[idx], mask)[
                    "coefficient"
                ]
                coefficient[batch] = np.where(
                    is_active, fitted_coefs, coefficient[batch]
                )
                violation = -expected_signs[batch] * fitted_coefs
                max_violation = violation.max(axis=1, keepdims=True)
                is_max = np.isclose(violation, max_violation, rtol=1e-10, atol=0)
                drop_idx = num_features - 1 - is_max[:, ::-1].argmax(axis=1)
                needs_refit = max_violation[:, 0] > NEGLIGIBLE_COEFFICIENT
                batch = batch[needs_refit]
                drop_round[batch, drop_idx[needs_refit]] = round_number
                if not len(batch):
                    break
        fields = {
            "feature": pa.array(list(features) * len(train), pa.string()),
            "dropped_in_round": pa.array(
                drop_round.ravel(), mask=drop_round.ravel() == 0
            ),
            "coefficient": pa.array(coefficient.ravel()),
        }
        return solvers.to_list_array(
            pa.StructArray.from_arrays(fields.values(), fields), num_features
        )

    return eliminate("train", signs, feature_mask)
