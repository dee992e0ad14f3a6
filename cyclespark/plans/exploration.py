"""Exploratory data analysis plans: profiling, previews, reshaping and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclespark.operators import panels, profiles, sketches, vintages
from cyclespark.operators.selection import Slice, select_slices
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS
from cyclespark.settings import Settings
from cyclespark.sources.snapshot import Snapshot


def profile_raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata, row count, missing value count and date range of each raw series."""
    data = Snapshot(spark, data_dir)
    return profiles.landed_series_profile(data.series_info, data.series_values)


def profile_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date range and completeness of each ticker's stored price history."""
    data = Snapshot(spark, data_dir)
    return profiles.price_profile(data.prices, data.tickers)


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three and last three observations of each series."""
    return profiles.head_tail(Snapshot(spark, data_dir).observations)


def slice_observations(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Select four spot-check slices: three around the 2020 downturn, plus candidates since 2025."""
    spot_checks = {
        "half_year": Slice("2020-01", "2020-06", include=[settings.trigger]),
        "ten_days": Slice("2020-03-01", "2020-03-10"),
        "one_day": Slice("2019-09-30", "2019-09-30"),
        "recent": Slice("2025", exclude=settings.not_screened),
    }
    return select_slices(
        Snapshot(spark, data_dir).observations.drop("indicator_id"), spot_checks
    )


def pivot_wide(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Pivot observations to one column per core indicator, keeping the original dates."""
    return panels.pivot_wide(Snapshot(spark, data_dir).observations, settings.core)


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series' full history to its last value per month, leaving gaps as nulls."""
    return panels.resample_monthly(Snapshot(spark, data_dir).observations)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' present and missing months, before and after forward filling."""
    return profiles.series_coverage(Snapshot(spark, data_dir).observations)


def complete_span(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Summarize each economy's months with no missing series, before and after forward filling."""
    return profiles.complete_span(Snapshot(spark, data_dir).observations, settings)


def point_in_time_panel(
    spark: SparkSession, data_dir: str, start: str = "2025-07", end: str = "2026-06"
) -> DataFrame:
    """Return each series' value as known at each month end, alongside its final revised value."""
    data = Snapshot(spark, data_dir)
    return vintages.build_point_in_time_panel(
        data.observations, data.updates, data.indicators, start, end
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per indicator and year across all economies."""
    return sketches.compute_indicator_quantiles(Snapshot(spark, data_dir).observations)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting series and economies, per year and overall."""
    return sketches.compute_reporting_coverage(Snapshot(spark, data_dir).observations)
