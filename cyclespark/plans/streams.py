"""Run the streaming jobs by replaying a snapshot's recorded feeds.

Each feed is replayed in a few batches, in arrival order. The job is stopped after each batch
and restarted from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclespark.modelling import inputs, logistic
from cyclespark.plans.workspace import SNAPSHOT_SETTINGS, Workspace
from cyclespark.schemas import OBSERVATION_KEY
from cyclespark.settings import Settings
from cyclespark.sources.tables import Table
from cyclespark.streaming.bars import BarIngestionJob
from cyclespark.streaming.cycle import LiveEpisodes, LiveRiskScores
from cyclespark.streaming.inbox import ParquetStreamSource
from cyclespark.streaming.job import StreamJob
from cyclespark.streaming.monitoring import FeedReport, ThresholdAlerts
from cyclespark.streaming.readings import (
    LatestValues,
    MergedObservations,
    MonthlyValues,
)

DELIVERIES = 3


def _replay_feed(
    job: StreamJob,
    feed: DataFrame,
    settings: Settings,
    arrival_time_col: str = "received_at",
) -> DataFrame:
    source = ParquetStreamSource(job.folder / "inbox", job.FEED_SCHEMA)
    # Every state partition writes files in every micro-batch, so keep the count low. The default
    # parallelism is enough because a replay never needs to scale beyond its current cluster.
    num_partitions = (
        settings.state_partitions or feed.sparkSession.sparkContext.defaultParallelism
    )
    for _ in source.replay(
        feed, arrival_time_col, DELIVERIES, staging=job.folder / "recorded"
    ):
        job.catch_up(source.stream(), num_partitions)
    return job.read()


def stream_merge_updates(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the update stream into a copy of the observation table and return the result."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    target_table = Table(
        workspace.folder / "observations",
        MergedObservations.TRACED_SCHEMA,
        OBSERVATION_KEY,
        origin=snapshot.location("fact_macro_observations"),
    )
    job = MergedObservations(workspace.folder, target_table, snapshot.indicators)
    return _replay_feed(job, snapshot.updates, settings).drop("indicator_id")


def stream_latest_values(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the latest streamed observation of each series."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    return _replay_feed(
        LatestValues(workspace.folder, snapshot.indicators), snapshot.updates, settings
    )


def stream_monthly_resample(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Resample streamed observations to month end, with all revisions applied."""
    workspace = Workspace(spark, data_dir)
    return _replay_feed(
        MonthlyValues(workspace.folder), workspace.snapshot.updates, settings
    )


def stream_cycle_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each economy's episodes after applying streamed recession flags and revisions."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    job = LiveEpisodes(
        workspace.folder, snapshot.observations, snapshot.indicators, settings
    )
    return _replay_feed(job, snapshot.updates, settings)


def stream_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Update the probability history from the stream, using models trained on stored rows only."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    models = logistic.train(
        inputs.model_input(snapshot.observations, settings), settings
    )
    saved_models = workspace.risk_store(settings).models.replace(models)
    job = LiveRiskScores(
        workspace.folder,
        snapshot.observations,
        snapshot.indicators,
        saved_models,
        settings,
    )
    return _replay_feed(job, snapshot.updates, settings)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Emit one alert per update that triggers the warning or shows an inverted yield curve."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    job = ThresholdAlerts(workspace.folder, snapshot.indicators, settings)
    return _replay_feed(job, snapshot.updates, settings)


def stream_feed_report(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute data quality metrics for the update feed per economy and week."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    return _replay_feed(
        FeedReport(workspace.folder, snapshot.indicators), snapshot.updates, settings
    )


def stream_load_market_bars(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Count streamed price records per ticker and outcome (accepted or rejection reason)."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.snapshot
    job = BarIngestionJob(workspace.folder, snapshot.tickers)
    return _replay_feed(job, snapshot.market_bars, settings, "fetched_at")
