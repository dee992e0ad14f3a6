"""Build the model input table: candidate features and a label, for months with no missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cyclespark.functions.numbers import flag_below
from cyclespark.modelling.labels import forward_label, target_name, warning_flag
from cyclespark.operators.panels import pivot_wide, build_wide_panel
from cyclespark.schemas import MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, INVERSION_FLAG, Settings


def feature_columns(features: Sequence[str]) -> list[str]:
    """Return the column names for the given features."""
    return [feature.lower() for feature in features]


def feature_value(feature: str, settings: Settings) -> Column:
    """Return a feature's expression on a wide panel: a series level or the curve inversion flag."""
    if feature == INVERSION_FLAG:
        return flag_below(col(settings.curve.lower()), 0).alias(feature)
    return col(feature.lower()).cast("double").alias(feature.lower())


def build_input_panel(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a wide panel of the series required for the model input."""
    codes = [*settings.series_behind(settings.candidates), settings.trigger]
    return build_wide_panel(observations, codes, settings)


def input_schema(settings: Settings) -> str:
    """Return the model input schema as a DDL string."""
    feature_fields = [
        f"{column} {'int' if column == INVERSION_FLAG else 'double'}"
        for column in feature_columns(settings.candidates)
    ]
    return ", ".join(
        ["economy_id bigint", "obs_date date", *feature_fields, "target int"]
    )


def _select_complete_rows(
    wide_panel: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    features = [feature_value(feature, settings) for feature in settings.candidates]
    return wide_panel.select(*MONTH_KEY, *extra_cols, *features, "target").dropna()


def build_model_input(
    wide_panel: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the model input from the output of :func:`build_input_panel`."""
    target = forward_label(warning_flag(settings), settings.horizon)
    return _select_complete_rows(wide_panel.withColumn("target", target), settings)


def model_input(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the model input directly from the observations."""
    return build_model_input(build_input_panel(observations, settings), settings)


def model_input_by_horizon(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the model input for every ``horizon`` from a single panel."""
    flag = warning_flag(settings)
    wide_panel = build_input_panel(observations, settings).withColumns(
        {
            target_name(horizon): forward_label(flag, horizon)
            for horizon in settings.horizons
        }
    )
    targets = [
        struct(lit(horizon).alias("horizon"), col(target_name(horizon)).alias("target"))
        for horizon in settings.horizons
    ]
    return _select_complete_rows(
        wide_panel.select("*", inline(array(*targets))), settings, "horizon"
    )


def align_model_input(
    panel: DataFrame, labels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the model input by pivoting a long monthly panel and joining the ``target`` labels."""
    wide_panel = pivot_wide(panel, settings.series_behind(settings.candidates))
    # Force a sort-merge join: stored labels compress to a few bits per row, so Spark would
    # otherwise broadcast them regardless of row count.
    return _select_complete_rows(
        wide_panel.join(labels.hint("merge"), MONTH_KEY), settings
    )
