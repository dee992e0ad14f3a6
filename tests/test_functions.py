"""Tests for the date, numeric and string parsing functions."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from cyclespark.functions import dates, numbers, parsing
from cyclespark.schemas import VALUE_TYPE
from cyclespark.session import configured
from tests.helpers import to_decimal, day, parse_utc_timestamp


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression on each input (a value or tuple of values)."""

    def evaluate_expression(expression, data_types, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(data_types))
        )
        results = df.select(expression(*map(col, df.columns))).collect()
        return {value: row[0] for value, row in zip(inputs, results)}

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_month_end_from_month_number(evaluate):
    expected = {
        day("1854-12-01"): day("1854-12-31"),
        day("1900-02-01"): day("1900-02-28"),
        day("1969-12-31"): day("1969-12-31"),
        day("2020-02-03"): day("2020-02-29"),
    }
    actual = evaluate(
        lambda date_col: dates.month_end(dates.month_number(date_col)),
        ["date"],
        expected,
    )
    assert actual == expected


def test_calendar_months_ignore_days_and_full_months_do_not(evaluate):
    expected = {
        (day("2021-01-31"), day("2021-02-28")): (1, 0),
        (day("2025-05-01"), day("2025-07-15")): (2, 2),
        (day("2025-05-15"), day("2025-07-15")): (2, 2),
        (day("2025-05-31"), day("2025-07-15")): (2, 1),
        (day("2025-09-14"), day("2025-07-15")): (-2, -1),
        (day("2025-07-20"), day("2025-07-15")): (0, 0),
    }

    def compute_month_diffs(start, end):
        return struct(
            dates.calendar_months_between(start, end),
            dates.full_months_between(start, end),
        )

    assert evaluate(compute_month_diffs, ["date", "date"], expected) == expected


def test_utc_date_ignores_session_time_zone(evaluate):
    expected = {
        parse_utc_timestamp("2025-07-31T23:59:59.999999"): day("2025-07-31"),
        parse_utc_timestamp("2025-08-01T00:00:00"): day("2025-08-01"),
        parse_utc_timestamp("1969-12-31T23:00:00"): day("1969-12-31"),
    }
    assert evaluate(dates.utc_date, ["timestamp"], expected) == expected


def test_period_bounds_cover_full_year_or_month():
    assert dates.period_bounds("2020") == (date(2020, 1, 1), date(2020, 12, 31))
    assert dates.period_bounds("2020-02") == (date(2020, 2, 1), date(2020, 2, 29))
    assert dates.period_bounds("2020-02-03") == (date(2020, 2, 3), date(2020, 2, 3))
    with pytest.raises(ValueError, match="not a year"):
        dates.period_bounds("June 2020")


def test_rebase_rounds_half_away_from_zero(evaluate):
    expected = {
        (to_decimal(1.005), to_decimal(100)): Decimal("1.01"),
        (to_decimal(-1.005), to_decimal(100)): Decimal("-1.01"),
        (to_decimal(-1), to_decimal(-2)): Decimal("50.00"),
        (to_decimal("9999999999.9999"), to_decimal(0.0001)): Decimal(
            "9999999999999900.00"
        ),
        (to_decimal(1), to_decimal(0)): None,
        (None, to_decimal(1)): None,
    }
    rng = Random(1)
    for _ in range(500):
        value, base_value = (
            Decimal(rng.randrange(1, 10 ** rng.randint(1, 14))) for _ in "va"
        )
        hundredths = int(
            Fraction(value) / Fraction(base_value) * 10_000 + Fraction(1, 2)
        )
        expected[value / 10_000, base_value / 10_000] = Decimal(hundredths) / 100
    assert evaluate(numbers.rebase, [VALUE_TYPE, VALUE_TYPE], expected) == expected


def test_null_and_nan_are_not_flagged(evaluate):
    values = [-0.1, 0.0, 0.49, 0.5, None, float("nan")]
    at_least_flags = evaluate(
        lambda value: numbers.flag_at_least(value, 0.5), ["double"], values
    )
    below_flags = evaluate(
        lambda value: numbers.flag_below(value, 0), ["double"], values
    )
    assert list(at_least_flags.values()) == [0, 0, 0, 1, 0, 0]
    assert list(below_flags.values()) == [1, 0, 0, 0, 0, 0]


def test_sigmoid_handles_extreme_scores(evaluate):
    expected = {-1e6: 0.0, 0.0: 0.5, 1e6: 1.0}
    assert evaluate(numbers.sigmoid, ["double"], expected) == expected


# The malformed strings in the following tests are synthetic.


def test_parse_date_accepts_only_valid_dates(evaluate):
    invalid_inputs = [
        None,
        "",
        "2021-02-29",
        "2021-2-3",
        "2021",
        "0000-01-01",
        "2020-01-01\n",
        "2020-01-01 1",
    ]
    expected = {" 2020-02-29 ": day("2020-02-29"), "1582-10-10": day("1582-10-10")}
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate(parsing.parse_date, ["string"], expected) == expected


def test_parse_decimal_accepts_only_well_formed_numbers_in_range(evaluate):
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1,204.5",
        "1d",
        "1e",
        "٣",
        "1\n",
        "9999999999.99995",
    ]
    expected = dict.fromkeys([*invalid_inputs, "1e999999999999", "9" * 500])
    expected |= dict.fromkeys(
        ["0e999", "1e-999999999", "-1e-99999999999999", "0." + "0" * 90], 0
    )
    rng = Random(2)
    valid_inputs = [
        " 7 ",
        "+.5",
        "5.",
        "-0.00005",
        "9999999999.99994",
        "0.00004" + "9" * 60,
    ]
    valid_inputs += [
        f"{rng.uniform(-9, 9):.{n % 20}f}e{n % 17 - 8}" for n in range(300)
    ]
    expected |= {
        text: Decimal(text).quantize(Decimal("1e-4"), ROUND_HALF_UP)
        for text in valid_inputs
    }
    actual = evaluate(
        lambda text: parsing.parse_decimal(text, VALUE_TYPE), ["string"], expected
    )
    assert actual == expected


def test_parse_count_accepts_only_digits(evaluate):
    expected = {" 007 ": 7, str(2**63 - 1): 2**63 - 1, "0" * 40: 0}
    expected |= dict.fromkeys(["+1", "-1", "1.0", "1e3", "", None, str(2**63)])
    assert evaluate(parsing.parse_count, ["string"], expected) == expected
