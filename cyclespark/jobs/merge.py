"""Merge revisions, corrections and re-fetched histories into the warehouse tables.

Each job atomically writes only the changed rows. Jobs are therefore idempotent, and an
interrupted job leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct

from cyclespark.jobs.runs import Run
from cyclespark.operators import changes, validation
from cyclespark.operators.joins import build_series_lookup
from cyclespark.operators.validation import ACCEPTED, SKIPPED_OUTCOMES
from cyclespark.operators.vintages import get_latest_releases
from cyclespark.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, SERIES_KEY
from cyclespark.sources.folders import materialize
from cyclespark.sources.tables import Table
from cyclespark.sources.warehouse import Warehouse

# Names of the outputs that these jobs write to their run directory.
UNKNOWN_SERIES_UPDATES = "unknown_series_updates"
QUARANTINED_BARS = "quarantined_bars"
PULLED_SERIES = "pulled_series"
PULL_DIFFERENCES = "pull_differences"


def merge_observations(warehouse: Warehouse, updates: DataFrame, run: Run) -> DataFrame:
    """Upsert the latest release of each observation and return the changes with their ``action``.

    Updates for series missing from the dimension table are quarantined.
    """
    indicators = warehouse.indicators.read()
    run.keep(
        UNKNOWN_SERIES_UPDATES,
        lambda: updates.join(indicators, SERIES_KEY, "left_anti"),
    )
    latest_df = get_latest_releases(updates).join(
        build_series_lookup(indicators), SERIES_KEY
    )
    return _merge(warehouse.observations, latest_df, keep_stored=["indicator_id"])


def merge_prices(warehouse: Warehouse, market_bars: DataFrame, run: Run) -> DataFrame:
    """Upsert each day's most recently fetched bar and return the changes with their ``action``.

    Unlike in a load, an invalid row does not fail the whole ticker: it is quarantined with its
    ``reason``. Ties on ``fetched_at`` are broken by the numeric columns, in descending order.
    """
    validated_df = validation.validate_bars(market_bars, warehouse.tickers.read())
    invalid_df = validated_df.filter(~col("outcome").isin(ACCEPTED, *SKIPPED_OUTCOMES))
    run.keep(
        QUARANTINED_BARS,
        lambda: invalid_df.select(*market_bars.columns, col("outcome").alias("reason")),
    )
    latest_df = (
        validated_df.filter(col("outcome") == ACCEPTED)
        .groupBy(*BAR_KEY)
        .agg(F.max(struct("fetched_at", *BAR_NUMERIC_COLUMNS)).alias("bar"))
        .select(*BAR_KEY, "bar.*")
    )
    return _merge(warehouse.prices, latest_df)


def _merge(
    table: Table, source_df: DataFrame, keep_stored: Sequence[str] = ()
) -> DataFrame:
    source_df = materialize(source_df.select(table.schema.names), "incoming")
    return table.merge(source_df, keep_stored=keep_stored)


def refresh_histories(
    warehouse: Warehouse, series_values: DataFrame, run: Run
) -> DataFrame:
    """Replace the full history of every known series whose re-fetched data passes validation.

    Returns one row per replaced series, counting the dates added, removed, changed and unchanged.
    """
    table = warehouse.observations
    parsed_df = validation.parse_readings(series_values).drop("date_text", "value_text")
    series_lookup = materialize(
        build_series_lookup(warehouse.indicators.read()), "directory"
    )
    staged_df = materialize(parsed_df.join(series_lookup, SERIES_KEY), "typed-readings")
    report = run.keep(
        PULLED_SERIES, lambda: validation.validate_histories(staged_df, table.key)
    )
    valid_series = report.filter(isnull("fault"))

    observations = staged_df.filter(~col("is_skipped")).select(table.schema.names)
    diff_df = run.keep(
        PULL_DIFFERENCES,
        lambda: changes.compare(
            observations.join(valid_series, SERIES_KEY, "left_semi"),
            table.read().join(valid_series, SERIES_KEY, "left_semi"),
            table.key,
            keep_stored=["indicator_id"],
            remove_absent=True,
        ),
    )
    table.upsert(changes.filter_changed_rows(diff_df), run.label)
    action = col(changes.ACTION)
    return diff_df.groupBy(*SERIES_KEY).agg(
        count_if(action == changes.INSERTED).alias("rows_added"),
        count_if(action == changes.REMOVED).alias("rows_removed"),
        count_if(action == changes.UPDATED).alias("rows_changed"),
        count_if(action == changes.KEPT).alias("rows_same"),
    )
