"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    current_date,
    date_from_unix_date,
    dayofmonth,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def as_of_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a column, defaulting to the current date."""
    return current_date() if as_of is None else lit(as_of)


def month_number(date_col: Column | str) -> Column:
    """Return the date's month index, counted in months since January 1970."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month with the given :func:`month_number`."""
    return add_months(lit(date(1970, 1, 31)), month_index)


def month_range(first: Column, last: Column) -> Column:
    """Return the month indexes from ``first`` to ``last`` inclusive; null if the range is empty."""
    return when(first <= last, sequence(first, last))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from ``start`` to ``end``, ignoring the day of the month."""
    return month_number(end) - month_number(start)


def full_months_between(start: Column, end: Column) -> Column:
    """Count the complete months from ``start`` to ``end``, negative if ``end`` is earlier.

    A month is complete once the earlier date's day of the month is reached, so 31 January to
    28 February is 0.
    """
    day_diff = dayofmonth(end) - dayofmonth(start)
    partial_month_adjustment = (
        when((start < end) & (day_diff < 0), 1)
        .when((start > end) & (day_diff > 0), -1)
        .otherwise(0)
    )
    return calendar_months_between(start, end) - partial_month_adjustment


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def period_bounds(period: str) -> tuple[date, date]:
    """Return the first and last day of a period such as ``2020``, ``2020-06`` or ``2020-06-15``."""
    match = re.fullmatch(r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?", period)
    if not match:
        raise ValueError(f"{period!r} is not a year, a month or a day")
    year, month, day = (None if part is None else int(part) for part in match.groups())
    if month is None:
        return date(year, 1, 1), date(year, 12, 31)
    if day is None:
        return date(year, month, 1), date(
            year, month, calendar.monthrange(year, month)[1]
        )
    return date(year, month, day), date(year, month, day)
