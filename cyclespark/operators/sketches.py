"""Approximate aggregations across all economies.

Group sizes grow with the data, so these use compact sketches that can be merged across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def _aggregate_with_quantiles(
    grouped: GroupedData,
    column: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column,
) -> DataFrame:
    """Compute each group's row count ``n``, its ``exact_aggs``, and quantiles from one sketch."""
    sketch = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    summary = grouped.agg(count("*").alias("n"), *exact_aggs, sketch.alias("quantiles"))
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def compute_event_bands(market_study: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute fan chart quantiles of rebased closes per ticker kind and day from recession start."""
    rebased = market_study.filter(col("normalized_price").isNotNull())
    with_kind = rebased.join(tickers.select("ticker", "kind"), "ticker")
    return _aggregate_with_quantiles(
        with_kind.groupBy("kind", "days_from_event"),
        "normalized_price",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


def compute_indicator_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles per series code and year."""
    readings = observations.filter(col("value").isNotNull())
    return _aggregate_with_quantiles(
        readings.groupBy("indicator_code", year("obs_date").alias("year")),
        "value",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_reporting_coverage(observations: DataFrame) -> DataFrame:
    """Count readings and estimate distinct series and economies, per year and overall (``all``)."""
    yearly_sketches = (
        observations.filter(col("value").isNotNull())
        .groupBy(year("obs_date").alias("year"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), HLL_PRECISION_BITS).alias("series"),
            hll_sketch_agg(xxhash64(*ECONOMY_KEY), HLL_PRECISION_BITS).alias(
                "economies"
            ),
        )
    )
    periods = array(col("year").cast("string"), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_estimate"),
            hll_sketch_estimate(hll_union_agg("economies")).alias("economies_estimate"),
        )
    )
