"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cyclespark import schemas
from cyclespark.sources.snapshot import SNAPSHOT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(14,4)": pa.decimal128(14, 4),
    "decimal(12,4)": pa.decimal128(12, 4),
}
_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_decimal(value: object) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 4)


def month_starts(start_month: str, count: int, step: int = 1) -> list[date]:
    start = day(f"{start_month}-01")
    month_indices = (start.year * 12 + start.month - 1 + step * n for n in range(count))
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def make_series_rows(
    code: str, values_by_date: Mapping[str, object], economy: int = 1, key: int = 1
) -> list[tuple]:
    """Build observation rows for one series from a mapping of dates to values."""
    return [
        (economy, key, code, day(obs_date), to_decimal(value))
        for obs_date, value in values_by_date.items()
    ]


def make_monthly_rows(
    code: str,
    start_month: str,
    values: Sequence[object],
    economy: int = 1,
    key: int = 1,
    step: int = 1,
) -> list[tuple]:
    """Build observation rows for one series, dated on month starts `step` months apart."""
    dates = map(str, month_starts(start_month, len(values), step))
    return make_series_rows(code, dict(zip(dates, values)), economy, key)


def make_indicator_row(key: int, code: str, economy: int = 1) -> tuple:
    return (
        key,
        economy,
        code,
        f"Name of {code}",
        "Bureau",
        "Monthly",
        None,
        None,
        None,
        None,
    )


def update(
    update_id: int,
    code: str,
    obs_date: str,
    value: object,
    released_at: str,
    economy: int = 1,
) -> tuple:
    """Build an update message whose arrival time equals its release time."""
    return (
        update_id,
        economy,
        code,
        day(obs_date),
        to_decimal(value),
        parse_utc_timestamp(released_at),
        parse_utc_timestamp(released_at),
    )


def observations(spark: SparkSession, *row_groups: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [row for rows in row_groups for row in rows], schemas.OBSERVATIONS_SCHEMA
    )


def write_parquet(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    columns = [column.split() for column in " ".join(schema.split()).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        ),
        path,
    )


def write_snapshot(snapshot_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a snapshot and return its path. Tables that are not specified are written empty."""
    for name, schema in SNAPSHOT_TABLES.items():
        write_parquet(snapshot_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables
    return str(snapshot_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    for name in SNAPSHOT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda r: [(c is not None, c) for c in r]
    )


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert row equality, ignoring order. Floats match within a tolerance, so cannot be sort keys."""
    key_indices = [
        index for index, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]

    def sort_key(row: tuple) -> list:
        return [(row[index] is not None, row[index]) for index in key_indices]

    actual_rows = sorted(map(tuple, df.collect()), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{df.columns}\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        assert df.dtypes == [
            (c, _SPARK_TYPE_NAMES.get(t, t))
            for c, t in zip(result.columns, duckdb_types)
        ]
        assert_rows_equal(df, result.fetchall())
