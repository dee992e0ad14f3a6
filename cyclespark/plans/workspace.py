"""Scratch space for jobs that run against a snapshot and write output."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from cyclespark.jobs.risk import RiskStore
from cyclespark.jobs.runs import Run, run_concurrently
from cyclespark.settings import Settings
from cyclespark.sources.folders import Folder, create_scratch_folder
from cyclespark.sources.formats import PARQUET, FileFormat
from cyclespark.sources.landing import LandingZone
from cyclespark.sources.snapshot import Snapshot
from cyclespark.sources.warehouse import Warehouse

# Snapshots are immutable, so pin the as-of date to keep query results reproducible.
SNAPSHOT_SETTINGS = Settings(as_of=date(2025, 7, 15))


class Workspace:
    """A snapshot paired with a new scratch folder for job output.

    The scratch folder is deleted when the application ends. If ``output`` is given, the risk
    model's stage outputs are saved there instead, so later jobs can read them.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.folder = create_scratch_folder(spark, "workspace")
        self.output = Folder(spark, output) if output else self.folder / "risk"

    def working_copy(self, in_catalog: bool = False) -> Warehouse:
        """Return a warehouse seeded from the snapshot, optionally in its own catalog namespace."""
        return Warehouse(
            self.spark,
            (self.folder / "warehouse").path,
            origin=self.snapshot,
            namespace=self._namespace if in_catalog else None,
        )

    def empty_warehouse(self) -> Warehouse:
        """Return an initially empty warehouse in its own catalog namespace."""
        return Warehouse(
            self.spark, (self.folder / "warehouse").path, namespace=self._namespace
        )

    def land(self, *feeds: str) -> LandingZone:
        """Write the given snapshot feeds to a landing zone as text files in downloader format."""
        landing_zone = LandingZone(self.spark, (self.folder / "landing").path)
        run_concurrently(
            self.spark,
            [
                partial(landing_zone.write, feed, self.snapshot.read(feed))
                for feed in feeds
            ],
        )
        return landing_zone

    def new_run(self) -> Run:
        """Create a run that shares no state with previous runs."""
        return Run(self.spark, (self.folder / f"run-{uuid.uuid4().hex}").path)

    def risk_store(
        self, settings: Settings, stage_format: FileFormat = PARQUET
    ) -> RiskStore:
        """Return the store for the risk model's stage outputs."""
        return RiskStore(self.output, settings, stage_format)

    @property
    def _namespace(self) -> str:
        return self.folder.name.replace("-", "_")
