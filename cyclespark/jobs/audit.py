"""Validate landed feeds against the warehouse constraints without loading any data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from cyclespark.jobs.runs import Run, run_concurrently
from cyclespark.operators import validation
from cyclespark.operators.changes import filter_overlapping_rows
from cyclespark.operators.constraints import (
    Constraints,
    count_violations,
    find_violations,
)
from cyclespark.operators.selection import union_by_name
from cyclespark.schemas import BAR_KEY, ECONOMY_KEY, OBSERVATION_KEY, SERIES_KEY
from cyclespark.sources.landing import MARKET_BARS, SERIES_INFO, SERIES_VALUES
from cyclespark.sources.warehouse import Warehouse


def _prepare_metadata_audit(
    series_info: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, Constraints]:
    return series_info, Constraints(
        row_rules=validation.get_metadata_rules(),
        key=[*ECONOMY_KEY, "series_code"],
        stored=warehouse.indicators.read().withColumnRenamed(
            "indicator_code", "series_code"
        ),
    )


def _readings(
    series_values: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, Constraints]:
    parsed_df = validation.parse_readings(series_values).filter(~col("is_skipped"))
    return parsed_df.drop("is_skipped", "is_bad"), Constraints(
        row_rules={"date": isnull("obs_date"), "number": isnull("value")},
        key=OBSERVATION_KEY,
        stored=filter_overlapping_rows(
            warehouse.observations.read(), parsed_df, OBSERVATION_KEY
        ),
        parents=warehouse.indicators.read().select(*SERIES_KEY),
    )


def _prepare_bars_audit(
    market_bars: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, Constraints]:
    parsed_df = validation.parse_bars(market_bars).filter(~col("is_header"))
    return parsed_df.drop("is_header"), Constraints(
        row_rules={"date": isnull("trade_date"), "number": col("has_bad_number")},
        key=BAR_KEY,
        stored=filter_overlapping_rows(warehouse.prices.read(), parsed_df, BAR_KEY),
        parents=warehouse.tickers.read().select("ticker"),
    )


# Maps each feed to a function returning the rows a load would insert and their constraints.
_AUDITS_BY_FEED = {
    SERIES_INFO: _prepare_metadata_audit,
    SERIES_VALUES: _readings,
    MARKET_BARS: _prepare_bars_audit,
}


def violations_table_name(feed: str) -> str:
    """Return the name of the table in which an audit run stores a feed's violations."""
    return f"{feed}_violations"


def audit_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], run: Run
) -> DataFrame:
    """Write each feed's invalid rows with the violated rule; return counts per feed and rule."""

    def audit_feed(feed: str) -> DataFrame:
        df, constraints = _AUDITS_BY_FEED[feed](feeds[feed], warehouse)
        violations = run.keep(
            violations_table_name(feed), lambda: find_violations(df, constraints)
        )
        counts = count_violations(df, violations, constraints.rules)
        return counts.select(lit(feed).alias("feed"), "*")

    return union_by_name(
        run_concurrently(run.spark, [partial(audit_feed, feed) for feed in feeds])
    )
