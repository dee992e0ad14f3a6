"""Streaming ingestion of raw price bars from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from cyclespark import schemas
from cyclespark.operators.selection import union_by_name
from cyclespark.operators.validation import ACCEPTED, validate_bars
from cyclespark.sources.folders import Folder
from cyclespark.streaming.job import StreamJob, build_append_writer, read_committed_rows


class BarIngestionJob(StreamJob):
    """Write valid rows to a typed table and quarantine all others with their raw values.

    Bars are not deduplicated: duplicates and corrections are all kept with their fetch timestamp.
    """

    FEED_SCHEMA = schemas.MARKET_BARS_SCHEMA
    ACCEPTED_SCHEMA = f"{schemas.PRICES_SCHEMA}, fetched_at timestamp_ltz"
    QUARANTINE_SCHEMA = f"{schemas.MARKET_BARS_SCHEMA}, trade_date date, outcome string"

    def __init__(self, folder: Folder, tickers: DataFrame) -> None:
        super().__init__(folder)
        self._tickers = tickers

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_bars(stream_df, self._tickers)
        is_accepted = col("outcome") == ACCEPTED
        accepted_df = validated_df.filter(is_accepted).select(
            *schemas.BAR_KEY, *schemas.BAR_NUMERIC_COLUMNS, "fetched_at"
        )
        quarantined_df = validated_df.filter(~is_accepted).drop(
            *schemas.BAR_NUMERIC_COLUMNS
        )
        return {
            "accepted": build_append_writer(accepted_df, self.folder / "accepted"),
            "quarantine": build_append_writer(
                quarantined_df, self.folder / "quarantine"
            ),
        }

    def accepted(self) -> DataFrame:
        """Return the accepted bars, with typed columns."""
        return read_committed_rows(self.folder / "accepted", self.ACCEPTED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, each with its validation ``outcome``."""
        return read_committed_rows(self.folder / "quarantine", self.QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the number of written rows and distinct trade dates per ticker and outcome."""
        ingested_df = union_by_name(
            [self.accepted().withColumn("outcome", lit(ACCEPTED)), self.quarantined()]
        )
        return ingested_df.groupBy("ticker", "outcome").agg(
            count("*").alias("line_count"),
            count_distinct("trade_date").alias("distinct_dates"),
        )
