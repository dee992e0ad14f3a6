"""Folder operations on any Hadoop-compatible file system, and cluster-wide scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cyclespark.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Staging folders start with an underscore so that Spark scans skip uncommitted writes.
PENDING_DIR = "_pending"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


@dataclass(frozen=True)
class Folder:
    """A path or URI, accessed using the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        fs, path = self._hadoop()
        return Folder(self.spark, fs.makeQualified(path).getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries under this folder that match a glob pattern, sorted by path."""
        fs, path = (self / pattern)._hadoop()
        paths = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [Folder(self.spark, matched_path) for matched_path in paths]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        fs, path = self._hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Folder) -> None:
        """Rename this folder, raising ``OSError`` if the target already exists."""
        fs, path = self._hadoop()
        _, destination = target._hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")
        fs.cancelDeleteOnExit(path)

    def temporary(self, purpose: str) -> Folder:
        """Create an empty, uniquely named subfolder that is deleted when the application exits."""
        temp_folder = self / f"{purpose}-{uuid.uuid4().hex}"
        temp_folder.create()
        fs, path = temp_folder._hadoop()
        fs.deleteOnExit(path)
        return temp_folder

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder that every executor sees, below the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cyclespark-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = Folder(spark, checkpoint_dir).temporary(purpose)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            _release_scratch_folder(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    The result is computed only once, survives executor loss, and gives the planner size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Intended for long-running jobs."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        _release_scratch_folder(folder)


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> Iterator[DataFrame]:
    """Apply named transformations in order, materializing and yielding each result.

    Each result is readable only until the next one is written, and any intermediate data that a
    step materializes is deleted when the step ends. Scratch usage therefore does not grow with
    the number of steps.
    """
    previous_folder = None
    for purpose, transform in steps:
        folder = create_scratch_folder(rows.sparkSession, purpose)
        with scratch_scope():
            rows = _write_and_read_back(transform(rows), folder)
        if previous_folder:
            _release_scratch_folder(previous_folder)
        previous_folder = folder
        yield rows


def _release_scratch_folder(folder: Folder) -> None:
    fs, path = folder._hadoop()
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
