"""Event studies of markets and indicators around the start of a recession.

``events`` is the output of ``regimes.get_recession_starts``. A series' *anchor* for an event is
its latest row on or before the event date, regardless of age and even if its value is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    max_by,
    median,
    struct,
    when,
)

from cyclespark.functions.dates import calendar_months_between
from cyclespark.functions.numbers import rebase
from cyclespark.operators.joins import asof_join, salted_join, get_distinct_series
from cyclespark.operators.ordering import (
    assign_sort_ranges,
    get_latest_records,
    sort_with_range_ids,
    repartition_by_key,
    estimate_num_partitions,
)
from cyclespark.operators.selection import select_series
from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings

EVENT_KEY = [*ECONOMY_KEY, "episode_number", "event_date"]
OVERLAY_KINDS = ("equity", "volatility")


def join_event_windows(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the rows within ``window_days`` of each event for their key, with the ``anchor`` value.

    Window bounds are inclusive, and a row appears once per window that contains it. A key with no
    anchor for an event produces no rows for that event.

    Each row carries the lagged date and value. The anchor is either inside the window or directly
    precedes its first row, so older history does not need to be joined. All steps share one
    shuffle of ``df`` into ``num_partitions``, which by default scales with the row count.
    """
    row_date = col(date_col)
    event_date = col("event_date")
    date_window = Window.partitionBy(*on).orderBy(date_col)
    lagged_df = repartition_by_key(df, *on, tasks=num_partitions).withColumns(
        {
            "prior_date": lag(date_col).over(date_window),
            "prior_value": lag(value_col).over(date_window),
        }
    )
    # Force a sort-merge join: the rows are already sorted by key, and compress so well that
    # Spark might otherwise broadcast them.
    joined_df = lagged_df.join(events.hint("merge"), list(on))
    windows_df = joined_df.filter(F.abs(datediff(row_date, event_date)) <= window_days)

    candidate_date = when(row_date <= event_date, row_date).when(
        col("prior_date") <= event_date, col("prior_date")
    )
    candidate_value = when(row_date <= event_date, col(value_col)).otherwise(
        col("prior_value")
    )
    episode_window = Window.partitionBy(*on, "episode_number")
    anchored_df = windows_df.withColumns(
        {
            "anchor_date": F.max(candidate_date).over(episode_window),
            "anchor": max_by(candidate_value, candidate_date).over(episode_window),
        }
    )
    return anchored_df.filter(col("anchor_date").isNotNull()).drop(
        "prior_date", "prior_value"
    )


def get_anchor_values(observations: DataFrame, events: DataFrame) -> DataFrame:
    """Return each series' anchor and its age for every event in its economy, or nulls if it has none."""
    candidates_df = observations.select(
        *SERIES_KEY,
        col("obs_date").alias("anchor_date"),
        col("value").alias("anchor_value"),
    )
    series_events = salted_join(get_distinct_series(observations), events)
    return asof_join(
        series_events, candidates_df, SERIES_KEY, "event_date", "anchor_date"
    ).select(
        *EVENT_KEY,
        "indicator_code",
        "anchor_date",
        "anchor_value",
        datediff("event_date", "anchor_date").alias("age_days"),
    )


def build_market_study(
    prices: DataFrame,
    tickers: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    in_order: bool = False,
) -> DataFrame:
    """Return daily closes around each event in the ticker's economy, rebased to 100 at the anchor.

    ``in_order`` sorts the result by economy, episode, ticker and date.
    """
    sort_cols = [*ECONOMY_KEY, "episode_number", "ticker"]
    ticker_events = salted_join(
        tickers.select("ticker", *ECONOMY_KEY), events, "ticker"
    )
    num_partitions = estimate_num_partitions(prices)
    if in_order:
        ticker_events = assign_sort_ranges(
            ticker_events, *sort_cols, ranges=num_partitions
        )
    windows_df = join_event_windows(
        prices,
        ticker_events,
        ["ticker"],
        "trade_date",
        "close",
        settings.event_days,
        num_partitions,
    )
    if in_order:
        required_cols = [
            *EVENT_KEY,
            "ticker",
            "trade_date",
            "close",
            "anchor",
            "range_id",
        ]
        windows_df = sort_with_range_ids(
            windows_df.select(required_cols),
            *sort_cols,
            "trade_date",
            ranges=num_partitions,
        )
    return windows_df.select(
        *EVENT_KEY,
        "ticker",
        "trade_date",
        datediff("trade_date", "event_date").alias("days_from_event"),
        col("close").alias("price"),
        col("anchor").alias("price_at_event"),
        rebase(col("close"), col("anchor")).alias("normalized_price"),
    )


def _build_indicator_windows(
    observations: DataFrame,
    events: DataFrame,
    settings: Settings,
    in_order: bool = False,
) -> DataFrame:
    sort_cols = [*ECONOMY_KEY, "episode_number", "series_id"]
    included_df = select_series(observations, exclude=settings.not_studied)
    series_df = included_df.groupBy(*SERIES_KEY).agg(
        F.min("obs_date").alias("first_date"), F.min("indicator_id").alias("series_id")
    )
    # Most recessions predate most series, so drop those pairs before joining the observations.
    series_events = salted_join(series_df, events).filter(
        col("first_date") <= col("event_date")
    )
    num_partitions = estimate_num_partitions(included_df)
    if in_order:
        series_events = assign_sort_ranges(
            series_events, *sort_cols, ranges=num_partitions
        )
    windows_df = join_event_windows(
        included_df,
        series_events,
        SERIES_KEY,
        "obs_date",
        "value",
        settings.event_days,
        num_partitions,
    )
    if in_order:
        windows_df = sort_with_range_ids(
            windows_df, *sort_cols, "obs_date", ranges=num_partitions
        )
    return windows_df.select(
        *EVENT_KEY,
        "indicator_id",
        "indicator_code",
        "obs_date",
        calendar_months_between("event_date", "obs_date").alias("months_from_event"),
        "value",
        col("anchor").alias("value_at_event"),
    )


def build_indicator_study(
    observations: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    in_order: bool = False,
) -> DataFrame:
    """Return observations around each event, without resampling, rebased to 100 at the anchor.

    ``in_order`` sorts the result by economy, episode, series ID and date.
    """
    return _build_indicator_windows(
        observations, events, settings, in_order
    ).withColumn("normalized_price", rebase(col("value"), col("value_at_event")))


def compute_indicator_differences(
    observations: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Subtract the anchor from the observations around each event; suits series near or below zero."""
    windows_df = _build_indicator_windows(observations, events, settings).drop(
        "indicator_id"
    )
    return windows_df.withColumn("difference", col("value") - col("value_at_event"))


def join_indicator_groups(study: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the dashboard ``group_name`` to an indicator study, dropping indicators without a group."""
    return study.join(groups, "indicator_code").select(
        "group_name",
        *ECONOMY_KEY,
        "episode_number",
        "indicator_code",
        "obs_date",
        "months_from_event",
        "value",
        "normalized_price",
    )


def select_representative_tickers(
    tickers: DataFrame, kinds: Sequence[str] = OVERLAY_KINDS
) -> DataFrame:
    """Select the alphabetically first ticker of each given kind in each economy."""
    filtered_df = tickers.filter(col("kind").isin(list(kinds)))
    return filtered_df.groupBy(*ECONOMY_KEY, "kind").agg(
        F.min("ticker").alias("ticker")
    )


def build_ticker_overlay(
    study: DataFrame,
    representative_tickers: DataFrame,
    kinds: Sequence[str] = OVERLAY_KINDS,
) -> DataFrame:
    """Pivot the rebased prices of :func:`select_representative_tickers` into ``<kind>_rebased`` columns."""
    pivot_cols = [
        F.max(when(col("kind") == kind, col("normalized_price"))).alias(
            f"{kind}_rebased"
        )
        for kind in kinds
    ]
    joined_df = study.join(representative_tickers.select("ticker", "kind"), "ticker")
    return joined_df.groupBy(*EVENT_KEY, "days_from_event").agg(*pivot_cols)


def compute_drawdowns(study: DataFrame) -> DataFrame:
    """Compute the low, high and maximum drawdown per ticker and recession.

    Null and non-positive prices are ignored. Ties for the low or high resolve to the earliest day.
    """
    group_cols = [*ECONOMY_KEY, "ticker", "episode_number"]
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("days_from_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    price = col("price")
    low = F.min(struct(price, "days_from_event", "normalized_price"))
    high = F.min(struct(-price, "days_from_event", "normalized_price"))
    return (
        study.filter(price > 0)
        .withColumn("peak", F.max(price).over(running_window))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("bars"),
            low["days_from_event"].alias("low_day"),
            low["normalized_price"].alias("low_rebased"),
            high["days_from_event"].alias("high_day"),
            high["normalized_price"].alias("high_rebased"),
            F.max(1 - price.cast("double") / col("peak").cast("double")).alias(
                "max_drawdown"
            ),
        )
    )


def compute_typical_path(differences: DataFrame) -> DataFrame:
    """Summarise differences from the anchor across recessions, per series and month offset.

    Only each month's last non-null difference is used, so daily and monthly series are weighted
    equally.
    """
    group_cols = [*SERIES_KEY, "months_from_event"]
    non_null_df = differences.filter(col("difference").isNotNull())
    monthly_df = get_latest_records(
        non_null_df.select(*group_cols, "episode_number", "obs_date", "difference"),
        [*group_cols, "episode_number"],
    )
    return monthly_df.groupBy(*group_cols).agg(
        count("*").alias("episodes"),
        F.min("difference").alias("min_difference"),
        F.max("difference").alias("max_difference"),
        (F.sum("difference").cast("double") / count("*")).alias("mean_difference"),
        median(col("difference").cast("double")).alias("median_difference"),
    )
