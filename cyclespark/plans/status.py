"""Current status of each series and economy, with historical comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclespark.modelling.inputs import feature_value
from cyclespark.operators import regimes, status
from cyclespark.operators.panels import build_wide_panel
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY
from cyclespark.settings import INVERSION_FLAG, Settings
from cyclespark.sources.snapshot import Snapshot


def latest_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation of each series, sorted by economy and indicator name."""
    snapshot = Snapshot(spark, data_dir)
    latest_values = status.get_latest_values(snapshot.observations, snapshot.indicators)
    return latest_values.orderBy(*ECONOMY_KEY, "indicator_name", "indicator_code")


def indicator_change(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each series' latest value with its lagged values from one month to ten years back."""
    snapshot = Snapshot(spark, data_dir)
    return status.compute_lookback_levels(
        snapshot.observations, snapshot.indicators, settings
    )


def horizon_deltas(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the change in each series over six lookback horizons."""
    return status.compute_horizon_deltas(indicator_change(spark, data_dir, settings))


def recession_flag_current(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's current recession flag and the months since it last changed."""
    return regimes.get_regime_status(Snapshot(spark, data_dir).observations, settings)


def current_status_board(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Summarize each economy's regime, warning flags, and series up or down year over year."""
    lookback_levels = indicator_change(spark, data_dir, settings)
    return status.build_status_board(
        lookback_levels, recession_flag_current(spark, data_dir, settings), settings
    )


def economic_cycle_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's numbered expansions and recessions with their durations."""
    return regimes.build_episodes(Snapshot(spark, data_dir).observations, settings)


def episode_duration_stats(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare the ongoing episode's duration with that of completed episodes over three eras."""
    return regimes.compute_duration_stats(
        economic_cycle_episodes(spark, data_dir, settings)
    )


def prices_with_regime(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Join each daily closing price to the episode that contains its trade date."""
    snapshot = Snapshot(spark, data_dir)
    episodes = regimes.build_episodes(snapshot.observations, settings)
    return regimes.join_prices_with_regime(snapshot.prices, snapshot.tickers, episodes)


def latest_vs_history(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each series' latest value, its historical percentile, and the mean in each regime."""
    observations = Snapshot(spark, data_dir).observations
    return status.compare_latest_to_history(
        observations, regimes.build_episodes(observations, settings)
    )


def inversion_lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute the lead time from each yield curve inversion to the next recession start."""
    observations = Snapshot(spark, data_dir).observations
    inversion_flags = build_wide_panel(observations, [settings.curve], settings).select(
        *MONTH_KEY, feature_value(INVERSION_FLAG, settings)
    )
    return regimes.compute_inversion_lead_times(
        inversion_flags, regimes.get_recession_starts(observations, settings)
    )
