"""Current status of each series and economy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from cyclespark.functions.numbers import flag_at_least, flag_below
from cyclespark.operators.joins import (
    salted_join,
    get_distinct_series,
    with_indicator_name,
)
from cyclespark.operators.ordering import get_latest_records
from cyclespark.operators.regimes import EXPANSION, RECESSION, tag_regime
from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings

# Maps each lookback in months to its output column name.
LOOKBACKS = {
    1: "previous_month_value",
    3: "previous_quarter_value",
    12: "previous_year_value",
    36: "previous_3years_value",
    60: "previous_5years_value",
    120: "previous_10years_value",
}


def get_latest_values(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the latest row of each series with its indicator name, even if its value is null."""
    latest = with_indicator_name(
        get_latest_records(observations, SERIES_KEY), indicators
    )
    return latest.select(*SERIES_KEY, "indicator_name", "obs_date", "value")


def compute_lookback_levels(
    observations: DataFrame,
    indicators: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    lookbacks: Mapping[int, str] = LOOKBACKS,
) -> DataFrame:
    """Return each series' latest reading and its level at each lookback.

    Each month is represented by its last row. Lookbacks count only months that have rows, so gaps
    shift them. For quarterly series each step counts as three months, and lookbacks that fall
    between quarters are null.
    """
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("month"))
    # Spark also applies the rank limit before the shuffle, so older months are pruned early.
    ranked = (
        observations.withColumn("month", trunc("obs_date", "month"))
        .withColumn("recency", dense_rank().over(recency_window))
        .filter(col("recency") <= max(lookbacks) + 1)
    )
    months_per_step = when(
        col("indicator_code").isin(list(settings.quarterly)), 3
    ).otherwise(1)
    months_back = (col("recency") - 1) * months_per_step

    def get_level_at(months: int) -> Column:
        return max_by("value", when(months_back == months, col("obs_date")))

    levels = (
        ranked.filter(months_back.isin(0, *lookbacks))
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("indicator_id", "obs_date").alias("indicator_id"),
            F.max("obs_date").alias("obs_date"),
            get_level_at(0).alias("current_value"),
            *[get_level_at(months).alias(name) for months, name in lookbacks.items()],
        )
    )
    return with_indicator_name(levels, indicators).select(
        *SERIES_KEY, "indicator_name", "obs_date", "current_value", *lookbacks.values()
    )


def compute_horizon_deltas(
    levels: DataFrame, lookbacks: Mapping[int, str] = LOOKBACKS
) -> DataFrame:
    """Unpivot :func:`compute_lookback_levels` to one row per series and lookback, with its delta."""
    horizons = [
        struct(lit(months).alias("horizon_months"), col(name).alias("previous_value"))
        for months, name in lookbacks.items()
    ]
    return levels.select("*", inline(array(*horizons))).select(
        *SERIES_KEY,
        "horizon_months",
        "obs_date",
        "current_value",
        "previous_value",
        (col("current_value") - col("previous_value")).alias("delta"),
    )


def build_status_board(
    levels: DataFrame, regime_status: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each economy: series up, down or flat year over year, warning flags and regime."""
    current_value = col("current_value")
    year_ago_value = col("previous_year_value")

    def get_current_value(code: str) -> Column:
        return F.max(when(col("indicator_code") == code, current_value))

    summary = levels.groupBy(*ECONOMY_KEY).agg(
        F.max("obs_date").alias("latest_date"),
        count("*").alias("series_count"),
        count_if(current_value > year_ago_value).alias("series_up"),
        count_if(current_value < year_ago_value).alias("series_down"),
        count_if(current_value == year_ago_value).alias("series_flat"),
        (
            flag_at_least(get_current_value(settings.trigger), settings.trigger_level)
            == 1
        ).alias("trigger_on"),
        (flag_below(get_current_value(settings.curve), 0) == 1).alias("curve_inverted"),
    )
    return summary.join(regime_status.drop("transition_date"), ECONOMY_KEY, "left")


def compare_latest_to_history(
    observations: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return each series' latest reading, its percentile, and the series' mean in each regime."""
    readings = observations.filter(col("value").isNotNull()).select(
        *SERIES_KEY, "obs_date", "value"
    )
    tagged = tag_regime(
        readings, salted_join(get_distinct_series(observations), episodes), SERIES_KEY
    )

    def compute_regime_mean(state: int) -> Column:
        return avg(when(col("state") == state, col("value").cast("double")))

    return (
        tagged.withColumn(
            "latest", max_by("value", "obs_date").over(Window.partitionBy(*SERIES_KEY))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("obs_date").alias("obs_date"),
            F.max("latest").alias("value"),
            count("*").alias("readings"),
            (count_if(col("value") <= col("latest")) / count("*")).alias("percentile"),
            compute_regime_mean(RECESSION).alias("recession_mean"),
            compute_regime_mean(EXPANSION).alias("expansion_mean"),
        )
    )
