"""The landing zone, where downloaders write the raw feeds as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclespark import schemas
from cyclespark.sources.folders import Folder
from cyclespark.sources.formats import CSV, JSON

SERIES_INFO = "raw_series_info"
SERIES_VALUES = "raw_series_values"
MARKET_BARS = "raw_market_bars"

# Feed name -> (file format, schema, string column identifying the requested series or ticker).
FEEDS = {
    SERIES_INFO: (JSON, schemas.SERIES_INFO_SCHEMA, "series_code"),
    SERIES_VALUES: (CSV, schemas.SERIES_VALUES_SCHEMA, "series_code"),
    MARKET_BARS: (CSV, schemas.MARKET_BARS_SCHEMA, "ticker"),
}


class LandingZone:
    """One subfolder per feed: metadata as JSON Lines, histories and prices as CSV with a header."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def write(self, feed: str, df: DataFrame) -> None:
        """Append rows to a feed."""
        file_format, _, _ = FEEDS[feed]
        file_format.write(df, (self.folder / feed).path)

    def read(self, feed: str) -> DataFrame:
        """Read all rows of a feed using its declared schema."""
        file_format, schema, request_column = FEEDS[feed]
        df = file_format.read(self.folder.spark, schema, (self.folder / feed).path)
        # CSV reads empty strings as null, but the request identifier is never null.
        return df.fillna("", [request_column])
