"""Resolve releases and revisions into latest values and point-in-time views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cyclespark.functions.dates import month_end, month_number, period_bounds, utc_date
from cyclespark.operators.joins import get_distinct_series
from cyclespark.operators.ordering import get_latest_records
from cyclespark.operators.selection import union_by_name
from cyclespark.schemas import OBSERVATION_KEY, SERIES_KEY


def build_release_struct() -> Column:
    """Build a struct that orders updates by observation date, then release time, then update ID."""
    return struct("obs_date", "released_at", "update_id", "value")


def get_latest_releases(
    updates: DataFrame, keys: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return the latest update for each key, ignoring updates with a null value.

    Duplicates and arrival order do not affect the result, so this works for batch and streaming.
    """
    latest_releases = (
        updates.filter(col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.max(build_release_struct()).alias("release"))
    )
    return latest_releases.select(
        *[key for key in keys if key != "obs_date"], "release.*"
    )


def build_point_in_time_panel(
    observations: DataFrame,
    updates: DataFrame,
    indicators: DataFrame,
    start: str,
    end: str,
) -> DataFrame:
    """Return point-in-time and final readings per series and month end from ``start`` to ``end``.

    ``known_*`` is the latest reading released by the end of that day (UTC), treating stored
    observations as always known. ``final_*`` uses all releases, like a panel aligned by
    observation date. Where the two differ, such a panel has look-ahead bias.
    """
    first_month = month_number(lit(period_bounds(start)[0]))
    last_day = F.last_day(lit(period_bounds(end)[1]))
    is_candidate = col("value").isNotNull() & (col("obs_date") <= last_day)
    obs_month = greatest(month_number("obs_date"), first_month)

    # Stored rows have no release time, so any update for the same date takes precedence.
    stored = get_latest_records(
        observations.filter(is_candidate).select(
            *SERIES_KEY, obs_month.alias("month"), "obs_date", "value"
        ),
        [*SERIES_KEY, "month"],
    ).withColumn("is_known", lit(True))
    known_month = greatest(obs_month, month_number(utc_date("released_at")))
    effective_months = array(
        struct(obs_month.alias("month"), lit(False).alias("is_known")),
        struct(known_month.alias("month"), lit(True).alias("is_known")),
    )
    releases = updates.filter(is_candidate).select("*", inline(effective_months))
    candidates = (
        union_by_name([stored, releases])
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.max(when(col("is_known"), build_release_struct())).alias("known"),
            F.max(build_release_struct()).alias("final"),
        )
    )

    month_ends = get_distinct_series(indicators).select(
        *SERIES_KEY,
        explode(sequence(first_month, month_number(last_day))).alias("month"),
        lit(True).alias("is_month_end"),
    )
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("month", asc_nulls_first("is_month_end"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([candidates, month_ends])
        .withColumns(
            {
                version: F.max(version).over(cumulative_window)
                for version in ("known", "final")
            }
        )
        .filter("is_month_end")
        .select(
            *SERIES_KEY,
            month_end("month").alias("month_end"),
            col("known.obs_date").alias("known_date"),
            col("known.value").alias("known_value"),
            col("final.obs_date").alias("final_date"),
            col("final.value").alias("final_value"),
        )
    )
