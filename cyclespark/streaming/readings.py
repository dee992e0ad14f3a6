"""Streaming jobs that incrementally maintain observation tables.

Each job keeps the latest release per key in streaming state. A late-arriving older release
therefore never overwrites a newer one, even if the target table has no release metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, dayofmonth, last_day
from pyspark.sql.streaming import DataStreamWriter

from cyclespark import schemas
from cyclespark.functions.numbers import bit_mask
from cyclespark.operators.joins import build_series_lookup
from cyclespark.operators.vintages import get_latest_releases, build_release_struct
from cyclespark.schemas import SERIES_KEY
from cyclespark.sources.folders import Folder
from cyclespark.sources.tables import Table
from cyclespark.streaming.job import StreamJob, build_append_writer, read_committed_rows


class MergedObservations(StreamJob):
    """Upsert updates into an observation table and quarantine those for unknown series.

    The target can be the warehouse table or a table with :attr:`TRACED_SCHEMA`, which also records
    the ``update_id`` that each value came from.
    """

    TRACED_SCHEMA = f"{schemas.OBSERVATIONS_SCHEMA}, update_id bigint"

    def __init__(self, folder: Folder, table: Table, indicators: DataFrame) -> None:
        super().__init__(folder)
        self.table = table
        self._indicators = indicators

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        unmatched_updates = stream.join(self._indicators, SERIES_KEY, "left_anti")
        latest_releases = get_latest_releases(stream).join(
            build_series_lookup(self._indicators), SERIES_KEY
        )
        return {
            "merge": self._on_updates(latest_releases, self._merge),
            "set_aside": build_append_writer(
                unmatched_updates, self.folder / "unknown_series"
            ),
        }

    def _merge(self, latest_releases: DataFrame, batch_label: str) -> None:
        self.table.merge(latest_releases, batch_label, keep_stored=["indicator_id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined updates for unknown series, exactly as they were received."""
        return read_committed_rows(
            self.folder / "unknown_series", schemas.UPDATES_SCHEMA
        )


class LatestValues(StreamJob):
    """Maintain the latest release for the most recent observation date of each known series."""

    SCHEMA = """
        economy_id bigint, indicator_code string, indicator_name string, obs_date date,
        value decimal(14,4), update_id bigint
    """

    def __init__(self, folder: Folder, indicators: DataFrame) -> None:
        super().__init__(folder)
        self.table = Table(folder / "board", self.SCHEMA, SERIES_KEY)
        self._names = build_series_lookup(indicators, "indicator_name")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "board": self._on_updates(
                get_latest_releases(stream, SERIES_KEY), self._post
            )
        }

    def _post(self, latest_releases: DataFrame, batch_label: str) -> None:
        self.table.upsert(latest_releases.join(self._names, SERIES_KEY), batch_label)

    def read(self) -> DataFrame:
        return self.table.read()


class MonthlyValues(StreamJob):
    """Maintain the last non-null value per series and month. Past months can still be revised."""

    SCHEMA = """
        economy_id bigint, indicator_code string, month_end date, source_date date,
        value decimal(14,4), dates_seen bigint
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.table = Table(folder / "months", self.SCHEMA, [*SERIES_KEY, "month_end"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # A day-of-month bitmask gives an exact count of distinct dates with fixed-size state.
        day_mask = bit_mask(dayofmonth("obs_date"))
        monthly_values = (
            stream.filter(col("value").isNotNull())
            .groupBy(*SERIES_KEY, last_day("obs_date").alias("month_end"))
            .agg(
                F.max(build_release_struct()).alias("release"),
                bit_count(bit_or(day_mask)).alias("dates_seen"),
            )
            .select("*", col("release.obs_date").alias("source_date"), "release.value")
        )
        return {"months": self._on_updates(monthly_values, self.table.upsert)}

    def read(self) -> DataFrame:
        return self.table.read()
