"""A read-only export of the warehouse and its feeds: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclespark import schemas
from cyclespark.sources.folders import Folder
from cyclespark.sources.formats import PARQUET

SNAPSHOT_TABLES = {
    "dim_indicators": schemas.INDICATORS_SCHEMA,
    "fact_macro_observations": schemas.OBSERVATIONS_SCHEMA,
    "dim_tickers": schemas.TICKERS_SCHEMA,
    "fact_market_prices": schemas.PRICES_SCHEMA,
    "indicator_groups": schemas.INDICATOR_GROUPS_SCHEMA,
    "raw_series_info": schemas.SERIES_INFO_SCHEMA,
    "raw_series_values": schemas.SERIES_VALUES_SCHEMA,
    "raw_market_bars": schemas.MARKET_BARS_SCHEMA,
    "observation_updates": schemas.UPDATES_SCHEMA,
}


class Snapshot:
    """Typed readers for the tables in a snapshot. Each table may be a file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))

    def location(self, name: str) -> Folder:
        """Return the location of the named table."""
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table using its declared schema."""
        return PARQUET.read(self.spark, SNAPSHOT_TABLES[name], self.location(name).path)

    @property
    def indicators(self) -> DataFrame:
        """One row per series, with its surrogate key and description."""
        return self.read("dim_indicators")

    @property
    def observations(self) -> DataFrame:
        """One row per series and date."""
        return self.read("fact_macro_observations")

    @property
    def tickers(self) -> DataFrame:
        """One row per market index, with its home economy."""
        return self.read("dim_tickers")

    @property
    def prices(self) -> DataFrame:
        """One bar per ticker and trading day."""
        return self.read("fact_market_prices")

    @property
    def indicator_groups(self) -> DataFrame:
        """Mapping from series code to dashboard group, for series assigned to one."""
        return self.read("indicator_groups")

    @property
    def series_info(self) -> DataFrame:
        """Raw series metadata, one response per request."""
        return self.read("raw_series_info")

    @property
    def series_values(self) -> DataFrame:
        """Raw series histories, as unparsed strings."""
        return self.read("raw_series_values")

    @property
    def market_bars(self) -> DataFrame:
        """Raw price downloads, as unparsed strings."""
        return self.read("raw_market_bars")

    @property
    def updates(self) -> DataFrame:
        """New and revised observations, with at-least-once delivery."""
        return self.read("observation_updates")
