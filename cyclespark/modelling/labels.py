"""Compute the warning flag and the forward-looking labels derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from cyclespark.functions.numbers import flag_at_least
from cyclespark.operators.panels import build_wide_panel
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings


def target_name(horizon: int) -> str:
    """Return the name of the :func:`forward_targets` label column for a horizon."""
    return f"target_h{horizon}"


def warning_flag(settings: Settings) -> Column:
    """Return 1 where a wide panel's warning signal reaches the trigger level, else 0 (even if null)."""
    return flag_at_least(col(settings.trigger.lower()), settings.trigger_level)


def forward_label(flag: Column, horizon: int, min_months: int | None = None) -> Column:
    """Return 1 if the flag is 1 in any of an economy's next ``horizon`` months, else 0.

    The label is null where fewer than ``min_months`` (default: ``horizon``) future months exist,
    even if one of them is flagged: labelling only the early positives would bias the latest months.
    """
    time_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    has_enough_months = (
        lead("obs_date", min_months or horizon).over(time_window).isNotNull()
    )
    return when(
        has_enough_months, F.max(flag).over(time_window.rowsBetween(1, horizon))
    )


def forward_targets(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``flag`` and its label for each horizon, per economy and panel month.

    ``partial_h<n>`` is the model's label computed over the available future months, for spot checks.
    """
    flag = col("flag")
    wide_panel = build_wide_panel(observations, [settings.trigger], settings)
    return wide_panel.withColumn("flag", warning_flag(settings)).select(
        *MONTH_KEY,
        flag,
        *[
            forward_label(flag, horizon).alias(target_name(horizon))
            for horizon in settings.horizons
        ],
        forward_label(flag, settings.horizon, min_months=1).alias(
            f"partial_h{settings.horizon}"
        ),
    )


def derived_signal(
    observations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    smoothing: int = 3,
    lookback: int = 12,
) -> DataFrame:
    """Derive the warning signal from the unemployment rate, per economy and panel month.

    ``derived_value`` is the rate's ``smoothing``-month moving average minus its minimum over the
    previous ``lookback`` months, and is null until all of those months have a rate. ``flags_agree``
    is true if it yields the same flag as ``published_value``, and null if either value is missing.
    """
    rate = col(settings.jobless.lower())
    time_window = Window.partitionBy(*ECONOMY_KEY).orderBy("obs_date")
    # Values are forward-filled, so if the earliest month is non-null, all later months are too.
    has_full_window = lag(rate, smoothing + lookback - 1).over(time_window).isNotNull()
    increase = col("total") - F.min("total").over(
        time_window.rowsBetween(-lookback, -1)
    )
    derived = col("derived_value")
    published = col(settings.trigger.lower())
    threshold = settings.trigger_level
    return (
        build_wide_panel(observations, [settings.jobless, settings.trigger], settings)
        .withColumn(
            "total", F.sum(rate).over(time_window.rowsBetween(1 - smoothing, 0))
        )
        .withColumn(
            "derived_value",
            when(has_full_window, increase / smoothing).cast("decimal(15,4)"),
        )
        .select(
            *MONTH_KEY,
            derived,
            flag_at_least(derived, threshold).alias("derived_flag"),
            published.alias("published_value"),
            ((derived >= threshold) == (published >= threshold)).alias("flags_agree"),
        )
    )


def class_balance(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Count the positive, negative and unlabelled months per economy and label column."""
    counts = [
        struct(
            lit(label).alias("label"),
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
            count_if(isnull(label)).alias("unlabelled"),
        )
        for label in label_cols
    ]
    num_labelled = col("positives") + col("negatives")
    return (
        df.groupBy(*ECONOMY_KEY)
        .agg(array(*counts).alias("counts"))
        .select(*ECONOMY_KEY, inline("counts"))
        .withColumn("positive_rate", try_divide("positives", num_labelled))
    )


def target_rate_by(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the positive rate of ``target`` per economy and value of ``group_col``."""
    return df.groupBy(*ECONOMY_KEY, group_col).agg(
        count("*").alias("months"),
        F.sum("target").alias("positives"),
        avg("target").alias("target_rate"),
    )
