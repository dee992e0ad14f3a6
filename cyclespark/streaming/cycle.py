"""Streaming jobs that incrementally maintain episodes and risk scores.

A single revision can renumber all later episodes or be forward-filled into many later months.
These jobs therefore persist the few observations they depend on in a table, recompute the
economies affected by each micro-batch with the batch operators, and write only the changed rows.
Scores are recomputed only from the earliest affected month in each economy.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    explode,
    isnull,
    last_day,
    lit,
    max_by,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from cyclespark.modelling import logistic
from cyclespark.operators import changes, panels, regimes
from cyclespark.operators.selection import select_series, union_by_name
from cyclespark.operators.vintages import get_latest_releases
from cyclespark.schemas import ECONOMY_KEY, MONTH_KEY, OBSERVATION_KEY, SERIES_KEY
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.folders import Folder, materialize
from cyclespark.sources.tables import Table
from cyclespark.streaming.job import StreamJob

_READINGS_SCHEMA = (
    "economy_id bigint, indicator_code string, obs_date date, value decimal(14,4)"
)
# Indicator code for placeholder rows that only record that an economy has data in a given month.
_CALENDAR_SENTINEL = "(calendar)"


class _PerEconomyJob(StreamJob):
    """Base class for jobs that derive a table per economy from stored observations and updates."""

    def __init__(
        self, folder: Folder, table: Table, stored: DataFrame, indicators: DataFrame
    ) -> None:
        super().__init__(folder)
        self.table = table
        self._readings = Table(folder / "readings", _READINGS_SCHEMA, OBSERVATION_KEY)
        self._stored = stored
        self._indicators = indicators

    @abstractmethod
    def _relevant(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the updates that the output table depends on."""

    @abstractmethod
    def _derive(self, observations: DataFrame) -> DataFrame:
        """Compute the output rows for the economies in ``observations``."""

    def _as_readings(self, latest_releases: DataFrame) -> DataFrame:
        """Return the latest releases that should be persisted as observations."""
        return latest_releases.join(self._indicators, SERIES_KEY, "left_semi")

    def _affected(self, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the observations to recompute from and the existing output rows to replace."""
        affected_economies = revisions.select(*ECONOMY_KEY).distinct()
        return (
            self._readings.read().join(affected_economies, ECONOMY_KEY, "left_semi"),
            self.table.read().join(affected_economies, ECONOMY_KEY, "left_semi"),
        )

    def prepare(self) -> None:
        """On the first start, load the stored observations and backfill the output table."""
        if not self._readings.is_written():
            self._readings.replace(self._stored)
        if not self.table.is_written():
            self.table.replace(self._derive(self._readings.read()))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "revise": self._on_updates(
                get_latest_releases(self._relevant(stream)), self._revise
            )
        }

    def _revise(self, latest_releases: DataFrame, batch_label: str) -> None:
        observations, existing = self._affected(
            self._readings.upsert(self._as_readings(latest_releases), batch_label)
        )
        recomputed = self._derive(observations).select(self.table.schema.names)
        diff = changes.compare(recomputed, existing, self.table.key, remove_absent=True)
        self.table.upsert(changes.filter_changed_rows(diff), batch_label)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveEpisodes(_PerEconomyJob):
    """Maintain each economy's episodes. A revised regime flag can split, reopen or delete one."""

    SCHEMA = """
        economy_id bigint, episode_number int, state bigint, start_date date, end_date date,
        is_ongoing boolean
    """

    def __init__(
        self,
        folder: Folder,
        observations: DataFrame,
        indicators: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._settings = settings
        table = Table(
            folder / "episodes", self.SCHEMA, [*ECONOMY_KEY, "episode_number"]
        )
        super().__init__(
            folder, table, select_series(observations, [settings.regime]), indicators
        )

    def _relevant(self, stream: DataFrame) -> DataFrame:
        return select_series(stream, [self._settings.regime])

    def _derive(self, observations: DataFrame) -> DataFrame:
        episodes = regimes.build_episodes(observations, self._settings)
        return episodes.withColumn(
            "end_date", when(~col("is_ongoing"), col("end_date"))
        )


class LiveRiskScores(_PerEconomyJob):
    """Maintain each modelled economy's probability history, rescoring with fixed ``models``."""

    SCHEMA = "economy_id bigint, obs_date date, predicted_probability double"

    def __init__(
        self,
        folder: Folder,
        observations: DataFrame,
        indicators: DataFrame,
        models: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self._settings = settings
        self._models = models
        self._codes = settings.series_behind(settings.features)
        calendar_bounds = observations.groupBy(*ECONOMY_KEY).agg(
            array(F.min("obs_date"), F.max("obs_date")).alias("ends")
        )
        sentinel_rows = calendar_bounds.select(
            *ECONOMY_KEY,
            lit(_CALENDAR_SENTINEL).alias("indicator_code"),
            explode(array_distinct("ends")).alias("obs_date"),
        )
        table = Table(folder / "probabilities", self.SCHEMA, MONTH_KEY)
        stored = union_by_name(
            [select_series(observations, self._codes), sentinel_rows]
        )
        super().__init__(folder, table, stored, indicators)

    def prepare(self) -> None:
        """Record a hash of the models the job is started with, then initialize the tables."""
        models_hash = self._models.agg(
            bit_xor(xxhash64(*self._models.columns))
        ).first()[0]
        (self.folder / "models_seen" / str(models_hash)).create()
        super().prepare()

    def _relevant(self, stream: DataFrame) -> DataFrame:
        # Non-feature series can only extend the calendar, so they share one key per economy-month.
        code = col("indicator_code")
        obs_date = col("obs_date")
        is_feature = code.isin(self._codes)
        return stream.join(self._indicators, SERIES_KEY, "left_semi").withColumns(
            {
                "indicator_code": when(is_feature, code).otherwise(_CALENDAR_SENTINEL),
                "obs_date": when(is_feature, obs_date).otherwise(last_day(obs_date)),
            }
        )

    def _as_readings(self, latest_releases: DataFrame) -> DataFrame:
        return latest_releases

    def _affected(self, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Limit the recomputation to start at each economy's earliest revised month.

        Values are only forward-filled, so earlier months keep their scores. Their observations are
        collapsed into one row per series, dated on the economy's last observation date before the
        revised months. This also fills the gap if a revision falls after the end of the calendar.
        """
        if len(self.folder.glob("models_seen/*")) > 1:
            # Other models may have scored earlier months. Rescore them all to avoid mixing models.
            return super()._affected(revisions)
        obs_date = col("obs_date")
        first_revised_months = revisions.groupBy(*ECONOMY_KEY).agg(
            trunc(F.min(obs_date), "month").alias("since")
        )
        last_value = max_by("value", when(col("value").isNotNull(), obs_date))
        last_prior_date = F.max(when(isnull("month"), obs_date)).over(
            Window.partitionBy(*ECONOMY_KEY)
        )
        observations = materialize(
            self._readings.read()
            .join(materialize(first_revised_months, "since"), ECONOMY_KEY)
            .groupBy(
                *SERIES_KEY,
                when(obs_date >= col("since"), last_day(obs_date)).alias("month"),
            )
            .agg(F.max(obs_date).alias("obs_date"), last_value.alias("value"))
            .select(
                *SERIES_KEY,
                coalesce("month", last_prior_date).alias("obs_date"),
                "value",
            ),
            "recent-readings",
        )
        start_dates = materialize(
            observations.groupBy(*ECONOMY_KEY).agg(F.min(obs_date).alias("start")),
            "starts",
        )
        existing = (
            self.table.read()
            .join(start_dates, ECONOMY_KEY)
            .filter(obs_date >= col("start"))
        )
        return observations, existing.drop("start")

    def _derive(self, observations: DataFrame) -> DataFrame:
        panel = panels.build_wide_panel(observations, self._codes, self._settings)
        return logistic.predict(panel, self._models, self._settings)
