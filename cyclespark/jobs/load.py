"""Initialize the warehouse and append landed feeds to it.

Loads are append-only. Each series or ticker is validated before any of its rows are written, and
is loaded or rejected as a unit without blocking the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cyclespark.jobs.runs import Run, run_concurrently
from cyclespark.operators import validation
from cyclespark.operators.joins import build_series_lookup
from cyclespark.operators.selection import union_by_name
from cyclespark.operators.validation import ACCEPTED, ADDED, LOADED, SKIPPED_OUTCOMES
from cyclespark.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from cyclespark.sources.folders import materialize
from cyclespark.sources.landing import (
    MARKET_BARS,
    SERIES_INFO,
    SERIES_VALUES,
    LandingZone,
)
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.tables import Table
from cyclespark.sources.warehouse import LOADED_TABLES, Warehouse

logger = logging.getLogger(__name__)

# Names of the outputs that a load writes to its run directory.
INVALID_METADATA = "invalid_metadata"
OBSERVATION_REPORT = "observation_report"
PRICE_REPORT = "price_report"
TICKER_REPORT = "ticker_report"
REJECTED_TICKERS = "rejected_tickers"
SIZES_BEFORE = "sizes_before"

_DATE_COLUMNS = {
    "fact_macro_observations": "obs_date",
    "fact_market_prices": "trade_date",
}


def create_warehouse(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Declare the five tables and populate any that were never written from the snapshot.

    Tables missing from the snapshot stay empty; only the tickers are needed to start loading. Each
    table is written atomically, so the job can be rerun after an interruption at any point.
    """
    snapshot_tables = [
        name for name in LOADED_TABLES if snapshot.location(name).exists()
    ]
    if not snapshot_tables:
        raise FileNotFoundError(f"{snapshot.folder.path} holds none of {LOADED_TABLES}")
    if warehouse.namespace:
        warehouse.declare()
    write_tasks = [
        partial(warehouse.tables[name].replace, snapshot.read(name))
        for name in snapshot_tables
        if not warehouse.tables[name].is_written()
    ]
    run_concurrently(warehouse.spark, write_tasks)


def load_indicators(
    warehouse: Warehouse, series_info: DataFrame, run: Run
) -> DataFrame:
    """Append new series to the dimension table and return them. Invalid metadata is quarantined."""
    validated_df = validation.validate_metadata(series_info)
    run.keep(
        INVALID_METADATA,
        lambda: validated_df.dropna(subset="reason").drop("start_date"),
    )
    expected_state = warehouse.indicators.state()
    new_indicators = validation.build_new_indicators(
        validated_df, warehouse.indicators.read()
    )
    return warehouse.indicators.append(new_indicators, run.label, expected_state)


def load_tickers(warehouse: Warehouse, tickers: DataFrame, run: Run) -> DataFrame:
    """Append valid new tickers to the dimension table and return each input with its ``status``.

    Rejected rows are quarantined with a ``reason``. Existing tickers are never updated.
    """
    table = warehouse.tickers
    report = _get_or_refresh_report(
        table, run, TICKER_REPORT, partial(validation.checked_tickers, tickers)
    )
    rejected_df = report.filter(~col("status").isin(ADDED, validation.ALREADY_LISTED))
    run.redo(REJECTED_TICKERS, rejected_df.withColumnRenamed("status", "reason"))
    table.append(report.filter(col("status") == ADDED), run.label)
    return report


def _get_or_refresh_report(
    table: Table, run: Run, name: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the run's validation report for a batch, built against the table's rows.

    Once the batch is committed, the saved report is reused. Until then it is recomputed, because
    the table and the landed files may have changed since an earlier attempt.
    """
    return (
        run.read(name)
        if table.holds(run.label)
        else run.redo(name, build_report(table.read()))
    )


class HistoryLoad:
    """Landed histories that have been validated against a fact table and are ready to append.

    Attributes:
        report: One row per history with its line counts, ``rows_loaded`` and ``status``, which is
            either ``loaded`` or the failure reason.
    """

    def __init__(
        self,
        table: Table,
        parsed_df: DataFrame,
        run: Run,
        name: str,
        build_report: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._vetted_at = table.state()
        self.report = _get_or_refresh_report(table, run, name, build_report)
        self._table = table
        self._lines = parsed_df
        self._run = run

    def failed(self) -> DataFrame:
        """Return the report rows for histories that failed validation."""
        return self.report.filter(col("status") != LOADED)

    def append(self) -> DataFrame:
        """Append all valid histories atomically and return the inserted rows."""
        if failure_counts := dict(self.failed().groupBy("status").count().collect()):
            logger.warning(
                "histories failed: %s; see %s", failure_counts, self._run.folder.path
            )
        valid_histories = self.report.filter(col("status") == LOADED)
        valid_df = self._lines.filter(~col("is_skipped")).join(
            valid_histories, self._table.key[:-1]
        )
        return self._table.append(valid_df, self._run.label, self._vetted_at)


def validate_observations(
    warehouse: Warehouse, series_values: DataFrame, series_info: DataFrame, run: Run
) -> HistoryLoad:
    """Parse the landed histories, resolve their ids and write a per-series validation report."""
    table = warehouse.observations
    parsed_df = validation.parse_readings(series_values).drop("date_text", "value_text")
    staged_df = materialize(parsed_df, "typed-readings")
    requested_series = series_info.withColumnRenamed("series_code", "indicator_code")
    series_lookup = build_series_lookup(warehouse.indicators.read())

    def build_report(existing_df: DataFrame) -> DataFrame:
        return validation.build_load_report(
            staged_df,
            requested_series,
            series_lookup,
            existing_df,
            table.key,
            "unknown_series",
        )

    return HistoryLoad(table, staged_df, run, OBSERVATION_REPORT, build_report)


def validate_prices(
    warehouse: Warehouse, market_bars: DataFrame, run: Run
) -> HistoryLoad:
    """Parse the landed price downloads and write a per-ticker validation report."""
    table = warehouse.prices
    tickers = warehouse.tickers.read()
    parsed_df = validation.validate_bars(market_bars, tickers).select(
        *BAR_KEY,
        *BAR_NUMERIC_COLUMNS,
        col("outcome").isin(*SKIPPED_OUTCOMES).alias("is_skipped"),
        (~col("outcome").isin(ACCEPTED, *SKIPPED_OUTCOMES)).alias("is_bad"),
    )
    staged_df = materialize(parsed_df, "typed-bars")
    requested_tickers = staged_df.limit(0)
    known_tickers = tickers.select("ticker")

    def build_report(existing_df: DataFrame) -> DataFrame:
        return validation.build_load_report(
            staged_df,
            requested_tickers,
            known_tickers,
            existing_df,
            table.key,
            "unknown_ticker",
        )

    return HistoryLoad(table, staged_df, run, PRICE_REPORT, build_report)


def onboard_tickers(
    warehouse: Warehouse, tickers: DataFrame, market_bars: DataFrame, run: Run
) -> DataFrame:
    """Register the given tickers, then load their prices against the updated dimension table.

    Returns each input ticker with its ``status``, dimension columns, ``bars_added`` and
    ``last_date``. A newly registered ticker is not rolled back if its price load fails.
    """
    report = load_tickers(warehouse, tickers, run)
    inserted_bars = validate_prices(warehouse, market_bars, run).append()
    bar_counts = inserted_bars.groupBy("ticker").agg(count("*").alias("bars_added"))
    last_dates = (
        warehouse.prices.read()
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last_date"))
    )
    return (
        report.select("ticker", "status")
        .join(warehouse.tickers.read(), "ticker", "left")
        .join(bar_counts, "ticker", "left")
        .join(last_dates, "ticker", "left")
        .fillna(0, ["bars_added"])
    )


def load_warehouse(
    warehouse: Warehouse, landing: LandingZone, run: Run, until: str | None = None
) -> list[str]:
    """Load all three feeds, dimension first so that observations of new series can be loaded.

    Returns the stages completed by this call, out of ``indicators``, ``observations`` and
    ``prices``; ``until`` names the last stage to run. Calling again with the same run resumes it.
    """
    run.keep(SIZES_BEFORE, lambda: _table_sizes(warehouse))
    stages = {
        "indicators": lambda: load_indicators(
            warehouse, landing.read(SERIES_INFO), run
        ),
        "observations": lambda: validate_observations(
            warehouse, landing.read(SERIES_VALUES), landing.read(SERIES_INFO), run
        ).append(),
        "prices": lambda: validate_prices(
            warehouse, landing.read(MARKET_BARS), run
        ).append(),
    }
    return run.advance(stages, until)


def summarize_load(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return each table's row count before :func:`load_warehouse` and now, and its latest date."""
    counts_before = run.read(SIZES_BEFORE).select(
        "table_name", col("rows").alias("rows_before")
    )
    return counts_before.join(_table_sizes(warehouse), "table_name").select(
        "table_name",
        "rows_before",
        (col("rows") - col("rows_before")).alias("rows_added"),
        col("rows").alias("rows_after"),
        "last_date",
    )


def _table_sizes(warehouse: Warehouse) -> DataFrame:
    def get_table_stats(name: str) -> DataFrame:
        date_aggs = (
            [F.max(_DATE_COLUMNS[name]).alias("last_date")]
            if name in _DATE_COLUMNS
            else []
        )
        df = warehouse.tables[name].read()
        return df.agg(
            lit(name).alias("table_name"), count("*").alias("rows"), *date_aggs
        )

    return union_by_name(map(get_table_stats, LOADED_TABLES))
