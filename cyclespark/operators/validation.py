"""Parse and validate raw feeds before they are loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from cyclespark import schemas
from cyclespark.functions import parsing
from cyclespark.operators.changes import filter_overlapping_rows
from cyclespark.operators.ordering import with_row_numbers
from cyclespark.operators.selection import any_of, conform_to_schema, union_by_name
from cyclespark.schemas import (
    BAR_NUMERIC_COLUMNS,
    ECONOMY_KEY,
    PRICE_COLUMNS,
    SERIES_KEY,
)

DEFAULT_SOURCE = "FRED"
# Maximum length the indicator dimension allows for each raw metadata field.
METADATA_MAX_LENGTHS = {
    "series_code": 20,
    "title": 200,
    "frequency": 30,
    "units": 50,
    "seasonal_adjustment": 40,
}
DEFAULT_TICKER_SOURCE = "Yahoo Finance"
# Maximum length the ticker dimension allows for each field.
TICKER_MAX_LENGTHS = {"ticker": 10, "ticker_name": 100, "source": 20}
# Value of the date column in the second header row of a price download.
HEADER_MARKER = "Ticker"

LOADED = "loaded"
ACCEPTED = "accepted"
ADDED = "added"
ALREADY_LISTED = "already_listed"
# Price row outcomes that are expected in a download and are not errors.
SKIPPED_OUTCOMES = ("header", "before_start")


def get_metadata_rules() -> dict[str, Column]:
    """Map each metadata validation rule to the condition under which a row violates it."""
    return {
        "not_null": isnull("title") | isnull("frequency"),
        "length": any_of(
            length(field) > limit for field, limit in METADATA_MAX_LENGTHS.items()
        ),
    }


def validate_metadata(series_info: DataFrame) -> DataFrame:
    """Add the parsed ``start_date`` to raw metadata, and a rejection ``reason`` to invalid rows."""
    has_invalid_start = col("observation_start").isNotNull() & isnull("start_date")
    violations = {**get_metadata_rules(), "date": has_invalid_start}
    return series_info.withColumn(
        "start_date", parsing.parse_exact_date(col("observation_start"))
    ).withColumn(
        "reason",
        coalesce(*[when(condition, name) for name, condition in violations.items()]),
    )


def build_new_indicators(
    validated_metadata: DataFrame, indicators: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Build dimension rows for new series, using the first valid response for each.

    IDs are assigned consecutively in request order, starting after the highest existing ID.
    """
    valid_metadata = validated_metadata.filter(isnull("reason")).withColumnRenamed(
        "series_code", "indicator_code"
    )
    first_responses = (
        valid_metadata.groupBy(*SERIES_KEY)
        .agg(min_by(struct(*valid_metadata.columns), "request_no").alias("answer"))
        .join(indicators, SERIES_KEY, "left_anti")
        .select("answer.*")
    )
    max_id = indicators.agg(F.max("indicator_id")).first()[0] or 0
    return conform_to_schema(
        with_row_numbers(first_responses, "request_no", "indicator_id", after=max_id),
        StructType.fromDDL(schemas.INDICATORS_SCHEMA),
        renames={"title": "indicator_name", "start_date": "fred_start_date"},
        defaults={"source": source},
    )


def checked_tickers(listed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Deduplicate the tickers to register and assign each row the first matching ``status``.

    In order: ``already_listed``, ``too_long``, ``incomplete`` (missing ticker, economy or kind),
    ``listed_twice`` (conflicting rows for one ticker), and otherwise ``added``.
    """
    deduplicated = listed.select(tickers.columns).distinct()
    is_too_long = any_of(
        length(field) > limit for field, limit in TICKER_MAX_LENGTHS.items()
    )
    status = (
        when(col("is_known"), ALREADY_LISTED)
        .when(is_too_long, "too_long")
        .when(any_of(map(isnull, ("ticker", "economy_id", "kind"))), "incomplete")
        .when(col("count") > 1, "listed_twice")
        .otherwise(ADDED)
    )
    return (
        deduplicated.join(deduplicated.groupBy("ticker").count(), "ticker", "left")
        .join(tickers.select("ticker", lit(True).alias("is_known")), "ticker", "left")
        .select(*tickers.columns, status.alias("status"))
        .fillna(DEFAULT_TICKER_SOURCE, ["source"])
    )


def parse_readings(series_values: DataFrame) -> DataFrame:
    """Parse ``obs_date`` and ``value`` from raw history rows, using null where parsing fails.

    ``is_skipped`` flags rows whose value is marked as missing. ``is_bad`` flags any other row
    whose date or value cannot be parsed into its storage type.
    """
    parsed = series_values.select(
        *ECONOMY_KEY,
        col("series_code").alias("indicator_code"),
        "date_text",
        "value_text",
        parsing.parse_date("date_text").alias("obs_date"),
        parsing.parse_decimal("value_text", schemas.VALUE_TYPE).alias("value"),
        parsing.is_missing("value_text").alias("is_skipped"),
    )
    parse_failed = isnull("obs_date") | isnull("value")
    return parsed.withColumn("is_bad", ~col("is_skipped") & parse_failed)


def parse_bars(market_bars: DataFrame) -> DataFrame:
    """Parse raw price rows into typed columns and add ``is_header`` and ``has_bad_number`` flags."""
    parsed = market_bars.withColumns(
        {
            "is_header": trim("date_text").eqNullSafe(HEADER_MARKER),
            "trade_date": parsing.parse_date("date_text"),
            **{
                name: parsing.parse_decimal(f"{name}_text", schemas.PRICE_TYPE)
                for name in PRICE_COLUMNS
            },
            "volume": parsing.parse_count("volume_text"),
        }
    )
    parse_failures = (
        isnull(name) & ~parsing.is_missing(f"{name}_text")
        for name in BAR_NUMERIC_COLUMNS
    )
    return parsed.withColumn("has_bad_number", any_of(parse_failures))


def validate_bars(market_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Parse price rows and assign each the first matching ``outcome``, or else ``accepted``."""
    known_tickers = tickers.select(
        "ticker", "history_start", lit(True).alias("is_known")
    )
    outcome = (
        when(col("is_header"), "header")
        .when(isnull("is_known"), "unknown_ticker")
        .when(isnull("trade_date"), "bad_date")
        .when(col("trade_date") < col("history_start"), "before_start")
        .when(col("has_bad_number"), "bad_number")
        .otherwise(ACCEPTED)
    )
    bars = parse_bars(market_bars).join(known_tickers, "ticker", "left")
    return bars.select(
        *market_bars.columns,
        "trade_date",
        *BAR_NUMERIC_COLUMNS,
        outcome.alias("outcome"),
    )


def validate_histories(
    parsed_df: DataFrame, key: Sequence[str], existing_keys: DataFrame | None = None
) -> DataFrame:
    """Return each history's row counts and the first ``fault`` that rejects it entirely, if any.

    Args:
        parsed_df: Parsed rows with the key columns, ``is_skipped`` and ``is_bad``.
        key: The columns that identify a history, followed by the date column.
        existing_keys: Already stored keys that incoming readings must not duplicate.
    """
    existing_keys = (
        parsed_df.limit(0) if existing_keys is None else existing_keys
    ).select(*key, lit(True).alias("is_taken"))
    stats_by_date = (
        union_by_name([parsed_df, existing_keys])
        .groupBy(*key)
        .agg(
            count_if(~col("is_skipped")).alias("readings"),
            count_if("is_skipped").alias("skipped"),
            bool_or("is_bad").alias("is_bad"),
            bool_or("is_taken").alias("is_taken"),
        )
    )
    reading_count = col("readings")
    failure_reason = (
        when(F.max(reading_count) == 0, "empty")
        .when(bool_or("is_bad"), "bad_row")
        .when(F.max(reading_count) > 1, "date_twice")
        .when(bool_or(col("is_taken") & (reading_count > 0)), "already_stored")
    )
    return stats_by_date.groupBy(*key[:-1]).agg(
        F.sum(reading_count + col("skipped")).alias("rows_landed"),
        F.sum("skipped").alias("rows_skipped"),
        failure_reason.alias("fault"),
    )


def build_load_report(
    parsed_df: DataFrame,
    requested: DataFrame,
    dimension_df: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    unknown_status: str,
) -> DataFrame:
    """Report the load ``status`` and number of rows to append per received or requested history.

    Args:
        parsed_df: The parsed rows, as for :func:`validate_histories`.
        requested: Requested histories, which are reported even if no rows were received.
        dimension_df: One row per history in the dimension. Non-key columns are passed through.
        stored: The fact table, which must not already contain any of a history's incoming dates.
        key: The columns that identify a history, followed by the date column.
        unknown_status: The status for histories missing from the dimension.
    """
    history_key = list(key[:-1])
    # Each request becomes a placeholder row with null flags, so it does not affect the counts.
    validated = validate_histories(
        union_by_name([parsed_df, requested.select(*history_key)]),
        key,
        filter_overlapping_rows(stored, parsed_df, key),
    )
    status = when(col("is_known"), coalesce("fault", lit(LOADED))).otherwise(
        unknown_status
    )
    rows_loaded = when(
        status == LOADED, col("rows_landed") - col("rows_skipped")
    ).otherwise(0)
    return (
        validated.join(
            dimension_df.withColumn("is_known", lit(True)), history_key, "left"
        )
        .withColumns({"rows_loaded": rows_loaded, "status": status})
        .drop("fault", "is_known")
    )
