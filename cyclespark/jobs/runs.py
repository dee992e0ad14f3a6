"""Checkpointing that lets a job resume after an interruption at any point."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cyclespark.sources.exports import export
from cyclespark.sources.folders import Folder

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


class Run:
    """One execution of a job, identified by the folder that holds its reports and checkpoints.

    Reusing the folder of an earlier run resumes that run. Use a new folder for new input.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def label(self) -> str:
        """The identifier this run uses when appending batches to tables."""
        return hashlib.sha256(self.folder.uri.encode()).hexdigest()[:20]

    def keep(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the named Parquet checkpoint, building and writing it only if it is missing."""
        target = self.folder / name
        return self.read(name) if target.exists() else export(build_df(), target)

    def redo(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the named checkpoint, superseding any earlier attempt."""
        attempt = len(self._attempts(name))
        return export(df, self.folder / (f"{name}.{attempt:05d}" if attempt else name))

    def read(self, name: str) -> DataFrame:
        """Read the latest attempt of the named checkpoint."""
        latest = (self._attempts(name) or [self.folder / name])[-1]
        return self.spark.read.parquet(latest.path)

    def advance(
        self, stages: Mapping[str, Callable[[], object]], until: str | None = None
    ) -> list[str]:
        """Run the pending stages in order, up to and including ``until``, and return their names.

        An interrupted stage is rerun from the beginning, so every stage must be idempotent.
        """
        if until is not None and until not in stages:
            raise ValueError(f"{until!r} is not one of the stages {list(stages)}")
        completed = []
        for name, stage in stages.items():
            marker = self.folder / "finished" / name
            if not marker.exists():
                logger.info("starting stage %s", name)
                stage()
                marker.create()
                completed.append(name)
            if name == until:
                break
        return completed

    def _attempts(self, name: str) -> list[Folder]:
        return self.folder.glob(name) + self.folder.glob(f"{name}.[0-9]*")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent steps in parallel threads to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
