"""Out-of-sample evaluation of the risk model. ``input_df`` is the model input throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cyclespark.functions.dates import calendar_months_between, month_end, month_number
from cyclespark.functions.numbers import sigmoid
from cyclespark.modelling import folds, logistic, metrics
from cyclespark.modelling.inputs import feature_columns
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, INVERSION_FLAG, Settings


def score_holdout(
    input_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ECONOMY_KEY,
) -> DataFrame:
    """Return the holdout months, with ``score`` and ``target``, for every key with a fitted model."""
    features = settings.features
    fitted_df = logistic.fit(
        logistic.training_splits(input_df, features, settings, keys), features
    )
    scored_df = logistic.score_test_months(fitted_df, features)
    return scored_df.select(*keys, "train_rows", "obs_date", "score", "target")


def cross_validate(
    input_df: DataFrame,
    gaps: Sequence[int] = (0,),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit and evaluate per economy, ``gap`` and ``fold``. Metrics are null if no model was fitted."""
    features = settings.features
    splits_df = folds.walk_forward_splits(
        folds.collect_histories(input_df, feature_columns(features)),
        settings.folds,
        gaps,
    )
    scored_df = logistic.score_test_months(logistic.fit(splits_df, features), features)
    return metrics.evaluate(scored_df, [*ECONOMY_KEY, "gap", "fold", "train_rows"])


def compare_feature_sets(
    input_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a model for each named feature set and evaluate them all on the same holdout.

    ``inversion_coefficient`` is the coefficient of the yield curve inversion flag, if the set uses it.
    """
    features = sorted({INVERSION_FLAG}.union(*feature_sets.values()))
    variants = [
        struct(
            lit(name).alias("feature_set"),
            lit([feature in selected for feature in features]).alias("used"),
        )
        for name, selected in feature_sets.items()
    ]
    splits_df = logistic.training_splits(input_df, features, settings).select(
        "*", inline(array(*variants))
    )
    flag_index = features.index(INVERSION_FLAG)
    fitted_df = logistic.fit(splits_df, features, col("used")).withColumn(
        "inversion_coefficient",
        when(col("used")[flag_index], col("model.coefficient")[flag_index]),
    )
    scored_df = logistic.score_test_months(fitted_df, features)
    return metrics.evaluate(
        scored_df, [*ECONOMY_KEY, "feature_set", "inversion_coefficient"]
    )


def backtest(input_df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return out-of-sample probabilities, scoring each year with a model trained on earlier data."""
    features = settings.features
    splits_df = folds.yearly_splits(
        folds.collect_histories(input_df, feature_columns(features)), settings.horizon
    )
    fitted_df = logistic.fit(
        splits_df.filter(folds.has_both_classes("train")), features
    )
    return logistic.score_test_months(fitted_df, features).select(
        *MONTH_KEY,
        "train_rows",
        sigmoid(col("score")).alias("predicted_probability"),
        "target",
    )


def evaluate_recession_warnings(
    probabilities: DataFrame,
    recession_starts: DataFrame,
    lookback_months: int,
    alarm_threshold: float = 0.5,
) -> DataFrame:
    """Report whether the probability exceeded ``alarm_threshold`` before each recession start.

    ``status`` is ``warned``, ``missed``, or ``not_scored`` if none of the preceding
    ``lookback_months`` has a probability. ``first_alarm`` and ``lead_months`` are null unless the
    status is ``warned``.
    """
    probability = col("predicted_probability")
    preceding_months = sequence(
        month_number("event_date") - lookback_months, month_number("event_date") - 1
    )
    first_alarm = F.min(when(probability > alarm_threshold, col("obs_date")))
    status = (
        when(first_alarm.isNotNull(), "warned")
        .when(count(probability) > 0, "missed")
        .otherwise("not_scored")
    )
    return (
        recession_starts.withColumn("month", explode(preceding_months))
        .withColumn("obs_date", month_end("month"))
        .join(probabilities, MONTH_KEY, "left")
        .groupBy(*recession_starts.columns)
        .agg(
            status.alias("status"),
            count(probability).alias("months_scored"),
            F.max(probability).alias("peak_probability"),
            first_alarm.alias("first_alarm"),
            calendar_months_between(first_alarm, "event_date").alias("lead_months"),
        )
    )
