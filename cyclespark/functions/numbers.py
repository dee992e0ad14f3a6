"""Numeric column expressions for observations and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    isnan,
    lit,
    try_divide,
    when,
)


def rebase(value: Column, anchor: Column) -> Column:
    """Rebase ``value`` so that ``anchor`` is 100, rounded to two decimal places (HALF_UP).

    The result is exact for decimal inputs. A zero anchor returns null instead of raising an error.
    """
    return F.round(try_divide(value * 100, anchor), 2).cast("decimal(21,2)")


def flag_at_least(value: Column, threshold: float) -> Column:
    """Return 1 if ``value`` is at least ``threshold``, otherwise 0 (including null and NaN)."""
    # Spark orders NaN above every number, so the comparison alone would flag it.
    return when(~isnan(value) & (value >= threshold), 1).otherwise(0)


def flag_below(value: Column, threshold: float) -> Column:
    """Return 1 if ``value`` is below ``threshold``, otherwise 0 (including null and NaN)."""
    return when(value < threshold, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
