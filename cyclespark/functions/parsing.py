"""Strict parsing of dates and numbers from raw string columns.

Spark's casts are lenient (accepting ``2021-3``, ``1d``, ``inf``), so each is guarded by a regex.
Leading and trailing spaces are ignored, and unparseable values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when

# Placeholders that data providers use for missing numeric values.
MISSING_VALUE_MARKERS = ("", ".", "NaN")

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"
_DECIMAL_UNDERFLOW_THRESHOLD = 1e-40


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or a missing-value marker. Never returns null."""
    return coalesce(trim(text).isin(*MISSING_VALUE_MARKERS), lit(True))


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number of any size, with optional sign and exponent."""
    return trim(text).rlike(_NUMBER_PATTERN)


def parse_exact_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, rejecting any surrounding characters, including spaces."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date after trimming spaces."""
    return parse_exact_date(trim(text))


def parse_decimal(text: Column | str, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type`` with HALF_UP rounding. Returns null on overflow."""
    trimmed = trim(text)
    # The decimal cast treats 0e999 as an overflow and would expand every digit of 1e-999999999.
    rounds_to_zero = (trimmed.contains("e") | trimmed.contains("E")) & (
        F.abs(trimmed.try_cast("double")) < _DECIMAL_UNDERFLOW_THRESHOLD
    )
    parsed = when(rounds_to_zero, lit(0).cast(decimal_type)).otherwise(
        trimmed.try_cast(decimal_type)
    )
    return when(is_number(text), parsed)


def parse_count(text: Column | str) -> Column:
    """Parse a digits-only string as a bigint. Returns null on overflow."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DIGITS_PATTERN), trimmed.try_cast("bigint"))
