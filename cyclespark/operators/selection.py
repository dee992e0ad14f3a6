"""Helpers for filtering by series and period, and for selecting columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when
from pyspark.sql.types import StructType

from cyclespark.functions.dates import period_bounds


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to the schema's types.

    ``renames`` maps input column names to schema names. ``defaults`` provides constants for schema
    columns missing from ``df``; any other missing column is an error.
    """
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    existing_columns = set(df.columns)
    default_columns = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in existing_columns
    }
    return df.select(
        [
            default_columns.get(field.name, col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return conform_to_schema(
        spark.range(0), schema, defaults=dict.fromkeys(schema.names)
    ).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the conditions that are true for each row."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))


@dataclass(frozen=True)
class Slice:
    """A filter on series codes and a date range. Omitted fields are not filtered on.

    Both bounds are inclusive, and a year or month covers its whole period: an ``end`` of
    ``"2020-06"`` includes 30 June.
    """

    start: str | None = None
    end: str | None = None
    include: Sequence[str] | None = None
    exclude: Sequence[str] = ()

    def condition(
        self, date_col: str = "obs_date", code_col: str = "indicator_code"
    ) -> Column:
        """Return the slice as a predicate that can be pushed down to a scan."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= col(date_col) >= period_bounds(self.start)[0]
        if self.end is not None:
            predicate &= col(date_col) <= period_bounds(self.end)[1]
        if self.include is not None:
            predicate &= col(code_col).isin(list(self.include))
        if self.exclude:
            predicate &= ~col(code_col).isin(list(self.exclude))
        return predicate


def select_series(
    observations: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter to the series codes in ``include`` (all by default) that are not in ``exclude``."""
    return observations.filter(Slice(include=include, exclude=exclude).condition())


def select_slices(observations: DataFrame, slices: Mapping[str, Slice]) -> DataFrame:
    """Select several named slices in one scan; a row appears once per matching ``slice_name``."""
    conditions = {name: slice_spec.condition() for name, slice_spec in slices.items()}
    return observations.filter(any_of(conditions.values())).select(
        explode(get_matching_condition_names(conditions)).alias("slice_name"),
        *observations.columns,
    )
