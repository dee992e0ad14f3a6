"""Alerts and health metrics for the update stream. Duplicate messages are counted only once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cyclespark.functions.dates import utc_date
from cyclespark.operators.changes import ACTION, INSERTED
from cyclespark.operators.joins import build_series_lookup
from cyclespark.operators.selection import union_by_name
from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.folders import Folder
from cyclespark.sources.tables import Table
from cyclespark.streaming.job import StreamJob, deduplicate_stream


class ThresholdAlerts(StreamJob):
    """Emit one alert per message that reaches the trigger level or shows an inverted yield curve.

    A revision counts as a separate message: it may raise another alert but never retracts one.
    """

    SCHEMA = """
        update_id bigint, economy_id bigint, alert string, indicator_name string, obs_date date,
        value decimal(14,4)
    """

    def __init__(
        self,
        folder: Folder,
        indicators: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(folder)
        self.table = Table(folder / "alerts", self.SCHEMA, ["update_id"])
        self._settings = settings
        self._watched = col("indicator_code").isin(settings.trigger, settings.curve)
        self._names = build_series_lookup(
            indicators.filter(self._watched), "indicator_name"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        code = col("indicator_code")
        value = col("value")
        settings = self._settings
        is_triggered = (code == settings.trigger) & (value >= settings.trigger_level)
        is_inverted = (code == settings.curve) & (value < 0)
        messages = deduplicate_stream(stream.filter(is_triggered | is_inverted))
        alerts = messages.withColumn(
            "alert", when(is_triggered, "trigger").otherwise("inversion")
        )
        return {"alerts": self._on_updates(alerts, self._raise)}

    def _raise(self, alerts: DataFrame, batch_label: str) -> None:
        enriched_alerts = alerts.join(self._names, SERIES_KEY, "left")
        self.table.upsert(
            enriched_alerts.withColumn(ACTION, lit(INSERTED)), batch_label
        )

    def read(self) -> DataFrame:
        return self.table.read()


class FeedReport(StreamJob):
    """Count total, null-value, unknown-series and late messages per economy and release week.

    Weeks start on Monday, in UTC.
    """

    SCHEMA = """
        economy_id bigint, week_start date, messages bigint, null_values bigint,
        unknown_series bigint, late_messages bigint
    """

    def __init__(
        self,
        folder: Folder,
        indicators: DataFrame,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(folder)
        self.table = Table(folder / "weeks", self.SCHEMA, [*ECONOMY_KEY, "week_start"])
        self._known = build_series_lookup(indicators)
        self._late_micros = late_after // timedelta(microseconds=1)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"weeks": self._on_updates(deduplicate_stream(stream), self._count)}

    def _count(self, messages: DataFrame, batch_label: str) -> None:
        """Add a batch's new messages to the stored counts. The label makes this idempotent."""
        delay = unix_micros("received_at") - unix_micros("released_at")
        batch_counts = (
            messages.join(self._known, SERIES_KEY, "left")
            .groupBy(
                *ECONOMY_KEY, trunc(utc_date("released_at"), "week").alias("week_start")
            )
            .agg(
                count("*").alias("messages"),
                count_if(isnull("value")).alias("null_values"),
                count_if(isnull("indicator_id")).alias("unknown_series"),
                count_if(delay > self._late_micros).alias("late_messages"),
            )
        )
        key = self.table.key
        totals = [
            F.sum(column).alias(column)
            for column in batch_counts.columns
            if column not in key
        ]
        existing_counts = self.table.read().join(batch_counts, key, "left_semi")
        self.table.upsert(
            union_by_name([batch_counts, existing_counts]).groupBy(*key).agg(*totals),
            batch_label,
        )

    def read(self) -> DataFrame:
        return self.table.read()
