"""Multicollinearity diagnostics: variance inflation factors (VIF) and correlations.

For VIFs, Spark sums each economy's feature cross-products as exact integers, and only that small
matrix is passed to Python. Solving it in integer arithmetic as well distinguishes exact from near
collinearity without a numerical tolerance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    first,
    inline,
    lit,
    pandas_udf,
    raise_error,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from cyclespark.modelling.solvers import TICK_TOLERANCE, TICKS_PER_UNIT, TOO_FINE
from cyclespark.operators.ordering import estimate_num_partitions
from cyclespark.operators.panels import (
    join_month_columns,
    monthly_panel,
    select_series_with_calendar_bounds,
    build_wide_panel,
)
from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings

# Pickle the helpers below by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONSTANT_TERM = "const"
# A VIF above this is treated as infinite.
MAX_VIF = 1e8
# VIFs within this relative tolerance of the maximum are treated as tied with it.
TIE_TOLERANCE = 1e-6

CrossProducts = Mapping[tuple[str, str], int]


def _residual_sum_of_squares(
    products: CrossProducts, target: str, regressors: Sequence[str]
) -> Fraction:
    """Compute the residual sum of squares (RSS) of a least-squares fit by fraction-free elimination."""
    terms = [*regressors, target]
    matrix = [[products[row, column] for column in terms] for row in terms]
    divisor = 1
    while len(matrix) > 1:
        (pivot, *pivot_row), *rows = matrix
        if pivot == 0:
            matrix = [row[1:] for row in rows]
            continue
        matrix = [
            [
                (pivot * entry - leading * pivot_entry) // divisor
                for entry, pivot_entry in zip(entries, pivot_row)
            ]
            for leading, *entries in rows
        ]
        divisor = pivot
    return Fraction(matrix[0][0], divisor)


def _all_residual_sums_of_squares(
    products: CrossProducts, terms: Sequence[str]
) -> list[Fraction]:
    """Compute the RSS of each term regressed on all the others.

    At full rank, these are the reciprocals of the diagonal of the inverse cross-product matrix.
    """
    size, divisor = len(terms), 1
    rows = [
        [products[a, b] for b in terms] + [int(a == b) for b in terms] for a in terms
    ]
    for step in range(size):
        pivot_row, pivot = rows[step], rows[step][step]
        if pivot == 0:
            return [
                _residual_sum_of_squares(products, a, [b for b in terms if b != a])
                for a in terms
            ]
        rows = [
            [(pivot * a - row[step] * b) // divisor for a, b in zip(row, pivot_row)]
            for row in rows
        ]
        rows[step], divisor = pivot_row, pivot
    return [Fraction(divisor, row[size + index]) for index, row in enumerate(rows)]


def _compute_vifs(products: CrossProducts, features: Sequence[str]) -> dict[str, float]:
    """Return the VIF of the constant term and of each feature. Values may be infinite."""
    terms, vifs = (CONSTANT_TERM, *features), {}
    for term, rss in zip(terms, _all_residual_sums_of_squares(products, terms)):
        tss = _residual_sum_of_squares(
            products, term, [] if term == CONSTANT_TERM else [CONSTANT_TERM]
        )
        vifs[term] = float(tss / rss) if rss and tss / rss <= MAX_VIF else math.inf
    return vifs


def _finite_or_none(vif: float) -> float | None:
    return vif if math.isfinite(vif) else None


def _to_fixed_point(feature: str) -> Column:
    scaled = col(feature.lower()).cast("double") * TICKS_PER_UNIT
    exceeds_precision = F.abs(scaled - rint(scaled)) > TICK_TOLERANCE * F.abs(scaled)
    return when(exceeds_precision, raise_error(TOO_FINE)).otherwise(
        rint(scaled).cast("bigint")
    )


def _solve_per_economy(
    input_df: DataFrame,
    features: Sequence[str],
    solve: Callable[[CrossProducts], list],
    result_schema: str,
) -> DataFrame:
    """Apply ``solve`` to each economy's cross-product matrix and return the resulting rows."""
    terms = {
        CONSTANT_TERM: lit(1),
        **{name: _to_fixed_point(name) for name in features},
    }
    pairs = list(combinations_with_replacement(terms, 2))

    def to_symmetric_matrix(sums: Sequence[Decimal]) -> CrossProducts:
        upper_triangle = dict(zip(pairs, map(int, sums)))
        return upper_triangle | {
            (column, row): total for (row, column), total in upper_triangle.items()
        }

    @pandas_udf(f"array<struct<{result_schema}>>")
    def solve_products(sums: pd.Series) -> pd.Series:
        return sums.map(to_symmetric_matrix).map(solve)

    fixed_point_df = input_df.select(
        *ECONOMY_KEY, *[v.cast("decimal(18,0)").alias(n) for n, v in terms.items()]
    )
    sums = array(*[F.sum(col(row) * col(column)) for row, column in pairs])
    cross_products_df = fixed_point_df.groupBy(*ECONOMY_KEY).agg(sums.alias("sums"))
    return cross_products_df.select(*ECONOMY_KEY, inline(solve_products("sums")))


def compute_variance_inflation(
    input_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the ``vif`` of ``const`` and each model input feature, per economy and feature set.

    ``vif`` is null for a feature that is constant or perfectly collinear with the others.
    """

    def solve(products: CrossProducts) -> list:
        return [
            (name, term, _finite_or_none(vif))
            for name, features in feature_sets.items()
            for term, vif in _compute_vifs(products, features).items()
        ]

    features = sorted(set().union(*feature_sets.values()))
    return _solve_per_economy(
        input_df, features, solve, "feature_set string, feature string, vif double"
    )


def eliminate_collinear(
    input_df: DataFrame, features: Sequence[str], limit: float = 5.0
) -> DataFrame:
    """Repeatedly drop each economy's highest-VIF feature until all VIFs are below ``limit``.

    ``dropped_in_round`` is 0 for constant features and null for retained ones. In a tie, the
    feature whose name sorts last is dropped. ``vif`` is the feature's VIF when it was dropped, or
    its final VIF if it was retained.
    """

    def solve(products: CrossProducts) -> list:
        remaining = [
            name
            for name in features
            if _residual_sum_of_squares(products, name, [CONSTANT_TERM])
        ]
        results = {name: (name, 0, None) for name in features}
        for round_number in range(1, len(remaining) + 1):
            vifs = _compute_vifs(products, remaining)
            highest_vif = max(vifs[name] for name in remaining)
            if highest_vif < limit:
                results.update({name: (name, None, vifs[name]) for name in remaining})
                break
            to_drop = max(
                name
                for name in remaining
                if vifs[name] >= highest_vif * (1 - TIE_TOLERANCE)
            )
            results[to_drop] = (to_drop, round_number, _finite_or_none(vifs[to_drop]))
            remaining.remove(to_drop)
        return list(results.values())

    return _solve_per_economy(
        input_df, features, solve, "feature string, dropped_in_round int, vif double"
    )


def feature_correlations(
    observations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate every series with each model feature of its economy over their shared panel months.

    The correlation is null if either side is constant. Both sides are centred on their value in
    the calendar's last month, which every pair shares. This makes a constant series exactly 0 and
    preserves small changes in large values when they are cast to double.
    """
    codes = settings.series_behind(settings.features)

    def co_moment(left: Column, right: Column) -> Column:
        return F.sum(left * right) - try_divide(
            F.sum(left) * F.sum(right), count(right)
        )

    def correlate_with(code: str) -> Column:
        feature_value = col(code.lower())
        series_value = when(feature_value.isNotNull(), col("move"))
        denominator = sqrt(
            co_moment(series_value, series_value)
            * co_moment(feature_value, feature_value)
        )
        pearson = try_divide(co_moment(series_value, feature_value), denominator)
        clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
        # A filter on the code would be pushed down to only some consumers of the series bounds,
        # causing an extra scan.
        month_count = when(col("indicator_code") != code, count(feature_value))
        return struct(
            lit(code).alias("feature"),
            month_count.alias("months"),
            clamped.alias("correlation"),
        )

    latest_first_window = Window.partitionBy(*ECONOMY_KEY).orderBy(desc("obs_date"))
    centred_columns = {
        column: (col(column) - first(column).over(latest_first_window)).cast("double")
        for column in map(str.lower, codes)
    }
    features_df = build_wide_panel(
        select_series_with_calendar_bounds(observations, codes), codes, settings
    ).withColumns(centred_columns)
    # A task holds its observations and their filled months at once, so size partitions by row count.
    panel_df = monthly_panel(
        observations, settings, tasks=estimate_num_partitions(observations)
    )
    return (
        join_month_columns(panel_df.where(col("value").isNotNull()), features_df)
        .withColumn("move", (col("value") - col("last_value")).cast("double"))
        .groupBy(*SERIES_KEY)
        .agg(array(*map(correlate_with, codes)).alias("pairs"))
        .select(*SERIES_KEY, inline("pairs"))
        .where(col("months") > 0)
    )
