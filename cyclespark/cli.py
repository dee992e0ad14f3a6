"""The command line: run a query over a snapshot, or a job against a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cyclespark import schemas
from cyclespark.jobs import audit, load, merge, risk, tailored, views
from cyclespark.jobs.runs import Run
from cyclespark.operators.changes import ACTION
from cyclespark.plans.catalog import QUERIES
from cyclespark.session import build_session
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from cyclespark.sources.exports import export
from cyclespark.sources.folders import Folder
from cyclespark.sources.formats import CSV, JSON, PARQUET
from cyclespark.sources.landing import FEEDS, MARKET_BARS, SERIES_VALUES, LandingZone
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.warehouse import Warehouse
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

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}
_STREAM_JOBS = (
    "observations",
    "latest",
    "monthly",
    "episodes",
    "risk",
    "alerts",
    "health",
    "bars",
)

_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries shown by 'list'",
    },
    "job": {"choices": _STREAM_JOBS, "help": "the table to keep current"},
    "--snapshot": {
        "required": True,
        "help": "folder with one <table>.parquet per table",
    },
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--namespace": {
        "help": "catalog database in which the warehouse is kept current for SQL"
    },
    "--landing": {
        "required": True,
        "help": "folder with one subfolder per landed feed",
    },
    "--updates": {
        "required": True,
        "help": "Parquet files of new and revised readings",
    },
    "--run": {
        "required": True,
        "help": "folder for this run's reports; give it again to resume",
    },
    "--inbox": {
        "required": True,
        "help": "folder into which the feed's Parquet files arrive",
    },
    "--state": {
        "required": True,
        "help": "folder for the job's tables and checkpoints",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--tickers": {"required": True, "help": "Parquet files of the tickers to register"},
    "--save": {
        "required": True,
        "help": "folder for the panel, labels, results and models",
    },
    "--pooled": {
        "action": "store_true",
        "help": "fit one model to all economies together",
    },
    "--choose-by": {
        "help": "Parquet files of indicator groups, to choose each economy's features"
    },
    "--models": {
        "help": "the folder of the train or refresh-risk run whose models to use"
    },
    "--until": {"help": "stop after the stage of this name"},
    "--settings": {
        "type": Path,
        "help": "JSON file of settings that differ from the defaults",
    },
    "--output": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
    "--format": {
        "choices": _FORMATS,
        "default": PARQUET.name,
        "help": "file format of --output",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--namespace")


class Commands:
    """CLI handlers, one method per subcommand. Resources are initialized lazily."""

    ARGUMENTS = {
        "list": (),
        "query": ("name", "--snapshot", "--settings", "--output", "--format"),
        "create": (*_WAREHOUSE_OPTIONS, "--snapshot"),
        "audit": (*_WAREHOUSE_OPTIONS, "--landing", "--run"),
        "load": (*_WAREHOUSE_OPTIONS, "--landing", "--run", "--until"),
        "add_tickers": (*_WAREHOUSE_OPTIONS, "--tickers", "--landing", "--run"),
        "merge_updates": (*_WAREHOUSE_OPTIONS, "--updates", "--run"),
        "merge_prices": (*_WAREHOUSE_OPTIONS, "--landing", "--run"),
        "refresh_histories": (*_WAREHOUSE_OPTIONS, "--landing", "--run"),
        "screen": (*_WAREHOUSE_OPTIONS, "--save", "--settings"),
        "train": (
            *_WAREHOUSE_OPTIONS,
            "--save",
            "--pooled",
            "--choose-by",
            "--settings",
        ),
        "publish": (*_WAREHOUSE_OPTIONS, "--models", "--run", "--settings"),
        "refresh_risk": (
            *_WAREHOUSE_OPTIONS,
            "--updates",
            "--run",
            "--settings",
            "--until",
        ),
        "stream": (
            "job",
            *_WAREHOUSE_OPTIONS,
            "--inbox",
            "--state",
            "--every",
            "--models",
            "--settings",
        ),
        "serve": (*_WAREHOUSE_OPTIONS, "--settings"),
        "export": (*_WAREHOUSE_OPTIONS, "--snapshot"),
    }

    def __init__(
        self, options: argparse.Namespace, spark: SparkSession | None = None
    ) -> None:
        self._options = options
        self._given_spark = spark

    def list(self) -> None:
        """List the predefined queries."""
        for name, query in QUERIES.items():
            print(f"{name:28}{_docstring_summary(query)}")

    def query(self) -> None:
        """Run a predefined query over a snapshot."""
        options = self._options
        query = QUERIES[self._options.name]
        has_settings = (
            options.settings and "settings" in inspect.signature(query).parameters
        )
        query_kwargs = {"settings": self._settings} if has_settings else {}
        result = query(self._spark, options.snapshot, **query_kwargs)
        if options.output:
            export(
                result, Folder(self._spark, options.output), _FORMATS[options.format]
            )
        else:
            result.show(truncate=40)

    def create(self) -> None:
        """Create the warehouse tables and populate them from a snapshot."""
        load.create_warehouse(
            self._open(), Snapshot(self._spark, self._options.snapshot)
        )

    def audit(self) -> None:
        """Count constraint violations in the landed feeds without loading any rows."""
        feeds = {feed: self._landing.read(feed) for feed in FEEDS}
        audit.audit_feeds(self._warehouse, feeds, self._run).show(truncate=False)

    def load(self) -> None:
        """Append the landed metadata, histories and prices."""
        load.load_warehouse(
            self._warehouse, self._landing, self._run, self._options.until
        )
        load.summarize_load(self._warehouse, self._run).show(truncate=False)

    def add_tickers(self) -> None:
        """Register new tickers, and append their landed price histories."""
        tickers = PARQUET.read(
            self._spark, schemas.TICKERS_SCHEMA, self._options.tickers
        )
        market_bars = self._landing.read(MARKET_BARS)
        report = load.onboard_tickers(self._warehouse, tickers, market_bars, self._run)
        report.groupBy("status").count().show()

    def merge_updates(self) -> None:
        """Upsert new and revised observations."""
        _show_action_counts(
            merge.merge_observations(self._warehouse, self._updates, self._run)
        )

    def merge_prices(self) -> None:
        """Upsert overlapping and corrected price downloads."""
        market_bars = self._landing.read(MARKET_BARS)
        _show_action_counts(merge.merge_prices(self._warehouse, market_bars, self._run))

    def refresh_histories(self) -> None:
        """Replace the stored history of each re-fetched series."""
        series_values = self._landing.read(SERIES_VALUES)
        merge.refresh_histories(self._warehouse, series_values, self._run).show()

    def screen(self) -> None:
        """Screen every series, and save the results with the panel and the labels."""
        store = risk.RiskStore(Folder(self._spark, self._options.save), self._settings)
        store.screen(self._warehouse.observations.read()).show(truncate=40)

    def train(self) -> None:
        """Fit the risk models and save them with all intermediate outputs."""
        options = self._options
        observations = self._warehouse.observations.read()
        folder = Folder(self._spark, options.save)
        settings = self._settings
        if options.choose_by and options.pooled:
            raise SystemExit("a pooled model has the same features for all economies")
        if options.choose_by:
            groups = PARQUET.read(
                self._spark, schemas.INDICATOR_GROUPS_SCHEMA, options.choose_by
            )
            tailored.train_on_chosen_features(
                observations, groups, folder, settings
            ).show()
        else:
            risk.train_models(
                observations, risk.RiskStore(folder, settings), options.pooled
            ).show()

    def publish(self) -> None:
        """Score the warehouse with saved models, without refitting, and publish the result."""
        store = tailored.FeatureSelectionStore(self._models_folder, self._settings)
        if store.models.is_written():
            tailored.publish(self._warehouse, store, self._run).show()
        else:
            risk.rescore(self._warehouse, store.common, self._run).groupBy(
                "change"
            ).count().show()

    def refresh_risk(self) -> None:
        """Merge updates, retrain the models and republish the probabilities."""
        risk.refresh_risk(
            self._warehouse,
            self._updates,
            self._run,
            self._settings,
            self._options.until,
        )

    def stream(self) -> None:
        """Update a table from a stream, either processing available data or running continuously."""
        options, job = self._options, self._stream_job()
        stream_df = ParquetStreamSource(
            Folder(self._spark, options.inbox), job.FEED_SCHEMA
        ).stream()
        partitions = self._settings.state_partitions
        if options.every:
            job.start(stream_df, partitions, processingTime=options.every)
            self._spark.streams.awaitAnyTermination()
        else:
            job.catch_up(stream_df, partitions)
            job.read().show(truncate=40)

    def serve(self) -> None:
        """Refresh the namespace's tables and define its SQL views."""
        if not self._options.namespace:
            raise SystemExit("serve needs a --namespace")
        views.define_views(self._warehouse, self._settings)

    def export(self) -> None:
        """Write the warehouse's tables as a new snapshot."""
        self._warehouse.export(Snapshot(self._spark, self._options.snapshot))

    def _stream_job(self) -> StreamJob:
        state = Folder(self._spark, self._options.state)
        warehouse = self._warehouse
        observations = warehouse.observations.read()
        indicators = warehouse.indicators.read()
        job_factories = {
            "observations": lambda: MergedObservations(
                state, warehouse.observations, indicators
            ),
            "latest": lambda: LatestValues(state, indicators),
            "monthly": lambda: MonthlyValues(state),
            "episodes": lambda: LiveEpisodes(
                state, observations, indicators, self._settings
            ),
            "risk": lambda: LiveRiskScores(
                state, observations, indicators, self._models, self._settings
            ),
            "alerts": lambda: ThresholdAlerts(state, indicators, self._settings),
            "health": lambda: FeedReport(state, indicators),
            "bars": lambda: BarIngestionJob(state, warehouse.tickers.read()),
        }
        return job_factories[self._options.job]()

    @property
    def _models_folder(self) -> Folder:
        if not self._options.models:
            raise SystemExit(
                "--models has to name the folder of a run that trained models"
            )
        return Folder(self._spark, self._options.models)

    @property
    def _models(self) -> DataFrame:
        models_table = risk.RiskStore(self._models_folder).models
        if not models_table.is_written():
            raise SystemExit(
                f"{self._options.models} holds no models of the standard features"
            )
        return models_table.read()

    @cached_property
    def _spark(self) -> SparkSession:
        return self._given_spark or build_session()

    def _open(self) -> Warehouse:
        return Warehouse(
            self._spark, self._options.warehouse, namespace=self._options.namespace
        )

    @cached_property
    def _warehouse(self) -> Warehouse:
        warehouse = self._open()
        if not any(table.is_written() for table in warehouse.tables.values()):
            raise SystemExit(
                f"{self._options.warehouse} holds no warehouse; create it first"
            )
        return warehouse

    @property
    def _landing(self) -> LandingZone:
        return LandingZone(self._spark, self._options.landing)

    @property
    def _updates(self) -> DataFrame:
        return PARQUET.read(self._spark, schemas.UPDATES_SCHEMA, self._options.updates)

    @property
    def _run(self) -> Run:
        return Run(self._spark, self._options.run)

    @property
    def _settings(self) -> Settings:
        path = self._options.settings
        return (
            Settings.from_json(path.read_text(encoding="utf-8"))
            if path
            else DEFAULT_SETTINGS
        )


def _docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _show_action_counts(changes: DataFrame) -> None:
    changes.groupBy(ACTION).count().show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(prog="cyclespark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method_name, arg_names in Commands.ARGUMENTS.items():
        handler = getattr(Commands, method_name)
        subparser = subparsers.add_parser(
            method_name.replace("_", "-"), help=_docstring_summary(handler)
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cyclespark").setLevel(logging.INFO)
    options.action(Commands(options, spark))
