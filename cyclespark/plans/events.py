"""Event study queries for markets and indicators around the start of each recession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cyclespark.operators import event_studies, sketches
from cyclespark.operators.regimes import get_recession_starts
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS
from cyclespark.settings import Settings
from cyclespark.sources.exports import export_partitioned
from cyclespark.sources.folders import create_scratch_folder
from cyclespark.sources.snapshot import Snapshot


def _build_market_study(
    data: Snapshot, tickers: DataFrame, settings: Settings
) -> DataFrame:
    events = get_recession_starts(data.observations, settings)
    return event_studies.build_market_study(data.prices, tickers, events, settings)


def market_event_study(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each ticker's closes a year before and after each recession start, rebased to 100."""
    data = Snapshot(spark, data_dir)
    events = get_recession_starts(data.observations, settings)
    return event_studies.build_market_study(
        data.prices, data.tickers, events, settings, in_order=True
    )


def event_overlay(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's rebased equity and volatility indices side by side."""
    data = Snapshot(spark, data_dir)
    representative_tickers = event_studies.select_representative_tickers(data.tickers)
    return event_studies.build_ticker_overlay(
        _build_market_study(data, representative_tickers, settings),
        representative_tickers,
    )


def event_drawdowns(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the size and timing of each ticker's trough and peak around each recession start."""
    data = Snapshot(spark, data_dir)
    return event_studies.compute_drawdowns(
        _build_market_study(data, data.tickers, settings)
    )


def approx_event_bands(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return approximate quantiles of rebased closes across all economies, for fan charts."""
    data = Snapshot(spark, data_dir)
    return sketches.compute_event_bands(
        _build_market_study(data, data.tickers, settings), data.tickers
    )


def asof_anchors(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each series' latest reading as of each recession start, and its staleness."""
    observations = Snapshot(spark, data_dir).observations
    return event_studies.get_anchor_values(
        observations, get_recession_starts(observations, settings)
    )


def indicator_event_study(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each indicator a year before and after each recession start, rebased to 100."""
    observations = Snapshot(spark, data_dir).observations
    events = get_recession_starts(observations, settings)
    return event_studies.build_indicator_study(
        observations, events, settings, in_order=True
    )


def indicator_event_difference(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each indicator around each recession start as the difference from its anchor value."""
    observations = Snapshot(spark, data_dir).observations
    events = get_recession_starts(observations, settings)
    return event_studies.compute_indicator_differences(observations, events, settings)


def typical_indicator_path(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each indicator's typical monthly path across its economy's recessions."""
    return event_studies.compute_typical_path(
        indicator_event_difference(spark, data_dir, settings)
    )


def event_study_by_group(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    group: str | None = None,
) -> DataFrame:
    """Export the indicator study partitioned by group, then read back one ``group`` or all."""
    data = Snapshot(spark, data_dir)
    groups = data.indicator_groups
    group_observations = data.observations.join(groups, "indicator_code", "left_semi")
    events = get_recession_starts(data.observations, settings)
    study = event_studies.join_indicator_groups(
        event_studies.build_indicator_study(group_observations, events, settings),
        groups,
    )

    exported = export_partitioned(
        study, create_scratch_folder(spark, "event-study") / "study", "group_name"
    )
    return exported if group is None else exported.filter(col("group_name") == group)
