"""The star schema: two dimensions, two fact tables and the published probabilities."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cyclespark import schemas
from cyclespark.sources.catalog import (
    register_merge_on_read_view,
    register_table,
    sql_string,
)
from cyclespark.sources.exports import export
from cyclespark.sources.folders import Folder
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.tables import Table

PROBABILITY_TABLE = "fact_recession_probability"

# Table name -> (schema, primary key).
TABLES = {
    "dim_tickers": (schemas.TICKERS_SCHEMA, ["ticker"]),
    "dim_indicators": (schemas.INDICATORS_SCHEMA, ["indicator_id"]),
    "fact_macro_observations": (schemas.OBSERVATIONS_SCHEMA, schemas.OBSERVATION_KEY),
    "fact_market_prices": (schemas.PRICES_SCHEMA, schemas.BAR_KEY),
    PROBABILITY_TABLE: (schemas.PROBABILITIES_SCHEMA, schemas.MONTH_KEY),
}
LOADED_TABLES = [name for name in TABLES if name != PROBABILITY_TABLE]
# Sort order within fact table files. Most analyses filter by series code across all economies.
FACT_SORT_COLUMNS = {
    "fact_macro_observations": ["indicator_code", "economy_id", "obs_date"],
    "fact_market_prices": schemas.BAR_KEY,
}


class Warehouse:
    """The five warehouse tables, stored under one root folder.

    Args:
        spark: The session used for reads and writes.
        path: The warehouse's root folder.
        origin: A snapshot to use as the source of a zero-copy clone. The tables start with the
            snapshot's rows, and the snapshot itself is never modified.
        namespace: A catalog database in which the tables are registered if missing and kept up
            to date for SQL queries. The two fact tables are views over external tables, which
            are registered in a second database named ``<namespace>_parts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        origin: Snapshot | None = None,
        namespace: str | None = None,
    ) -> None:
        if namespace and not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a plain database name")
        self.spark = spark
        self.folder = Folder(spark, path)
        self.namespace = namespace
        self.tables = {
            name: Table(
                self.folder / name,
                schema,
                key,
                sort_by=FACT_SORT_COLUMNS.get(name, ()),
                origin=(
                    origin.location(name) if origin and name in LOADED_TABLES else None
                ),
                on_write=self._publish if namespace else None,
            )
            for name, (schema, key) in TABLES.items()
        }
        self.tickers = self.tables["dim_tickers"]
        self.indicators = self.tables["dim_indicators"]
        self.observations = self.tables["fact_macro_observations"]
        self.prices = self.tables["fact_market_prices"]
        self.probabilities = self.tables[PROBABILITY_TABLE]

    def declare(self) -> None:
        """Register all five tables in the namespace with their schemas and current data."""
        if not self.namespace:
            raise ValueError("this warehouse was opened without a namespace")
        for table in self.tables.values():
            self._publish(table)

    def export(self, snapshot: Snapshot) -> None:
        """Export all five tables to a snapshot that does not already contain them."""
        for name, table in self.tables.items():
            export(table.read(), snapshot.location(name))

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL name of a warehouse table or view."""
        return f"{self.namespace}.{name}"

    def _publish(self, table: Table) -> None:
        """Atomically point the table's catalog entry at its current files."""
        name = table.folder.name
        parts_database = f"{self.namespace}_parts"
        for database in (self.namespace, parts_database):
            location = sql_string((self.folder / "catalog" / database).uri)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )
        if name in FACT_SORT_COLUMNS:
            register_merge_on_read_view(table, self.sql_name(name), parts_database)
        else:
            register_table(table, self.sql_name(name))
