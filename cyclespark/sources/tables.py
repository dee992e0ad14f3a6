"""File-based, merge-on-read tables with atomic writes.

Every write goes to a staging folder and is committed by renaming that folder into place::

    <table>/00001/rows/00001            base rows of version 1, written by replace()
    <table>/00001/rows/00002.<label>    an appended batch
    <table>/00001/changes/00003         inserted, updated and removed rows, merged on read
    <table>/00001/changes-00019/00019   all earlier changes compacted into one superseding write
    <table>/00001/masks/00019           key ranges for efficiently skipping many superseded rows
    <table>/00002/...                   the next version, written by replace() or compact()

Committed files are never modified or deleted, so a DataFrame remains a consistent snapshot across
later writes. This requires a file system with atomic folder renames and a single writer per table
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, desc, lit, row_number, when
from pyspark.sql.types import StructType

from cyclespark.operators import changes as comparison
from cyclespark.operators import spans
from cyclespark.operators.changes import ACTION, INSERTED, REMOVED, UPDATED
from cyclespark.operators.selection import (
    conform_to_schema,
    create_empty_df,
    union_by_name,
)
from cyclespark.session import get_broadcast_threshold
from cyclespark.sources.folders import PENDING_DIR, Folder, materialized
from cyclespark.sources.formats import PARQUET, FileFormat

# At MAX_CHANGE_FOLDERS, the changes are compacted into one folder. If their size is at least
# COMPACT_AT_SHARE of the base files, the whole table is compacted instead.
MAX_CHANGE_FOLDERS = 16
COMPACT_AT_SHARE = 0.1

WRITE_NUMBER = "write_number"


class DuplicateKeyError(ValueError):
    """Raised when a batch contains a primary key that is duplicated or already in the table."""


class Table:
    """A table with a fixed schema, stored in its own folder.

    A write may have a *label* that acts as an idempotency key. If a write with that label is
    already committed, nothing is written and the earlier rows are returned, so a job that labels
    its writes is safe to rerun.

    Args:
        folder: The table's root folder.
        schema: The DDL schema to which all written rows are conformed.
        key: The primary key columns. Required for upserts.
        sort_by: The columns to sort by within each file, which enables data skipping.
        file_format: The storage format.
        origin: External files that provide the table's initial rows. They are never modified,
            which makes the table a zero-copy clone.
        on_write: Callback invoked with the table after every write, including no-op writes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str] = (),
        *,
        sort_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        origin: Folder | None = None,
        on_write: Callable[[Table], None] | None = None,
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._sort_by = list(sort_by)
        self._format = file_format
        self._origin = origin
        self._on_write = on_write or (lambda table: None)
        self.change_schema = StructType.fromDDL(
            f"{schema}, {WRITE_NUMBER} int, {ACTION} string"
        )

    def is_written(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self._version().glob("*/[0-9]*"))

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled("*", label))

    def state(self) -> tuple[int, int]:
        """Return ``(version, last write number)``, which changes whenever the data does."""
        version = self._version()
        writes = version.glob("rows/*") + self._changes(version).glob("*")
        return int(version.name), max(
            (int(w.name.split(".")[0]) for w in writes), default=0
        )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        version = self._version()
        return self._overlay(self._plain_rows(version), self._changes(version))

    def replace(self, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table and return the written rows."""
        version = self.folder / f"{int(self._version().name) + 1:05d}"
        staging_folder = self.folder.temporary(PENDING_DIR)
        self._write_rows(df, staging_folder / "rows/00001")
        staging_folder.move_to(version)
        self._on_write(self)
        return self._scan([version / "rows/00001"], self.schema)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        vetted_at: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Atomically append a batch and return the written rows.

        Raises :class:`DuplicateKeyError` if a key is duplicated in the batch or already exists.
        A caller that has already validated the keys can pass the :meth:`state` it validated against
        as ``vetted_at``, which skips the check unless the table has changed since.
        """
        write_folder = self._labelled("rows", label)
        if self._labelled("changes*", label):
            return self.upsert(df, label).drop(ACTION)
        if not write_folder:
            staging_folder = self.folder.temporary(PENDING_DIR)
            self._write_rows(df, staging_folder)
            batch_df = self._scan([staging_folder], self.schema)
            if self.key and vetted_at != self.state():
                self._refuse_duplicates(batch_df)
            if self._changes(self._version()).glob("*"):
                # If stored as base rows, the batch would be hidden by earlier deletes of its keys.
                return self.upsert(
                    batch_df.withColumn(ACTION, lit(INSERTED)), label
                ).drop(ACTION)
            write_folder, _ = self._next_write(self._version() / "rows", label)
            staging_folder.move_to(write_folder)
        self._on_write(self)
        return self._scan([write_folder], self.schema)

    def upsert(
        self,
        changes_df: DataFrame,
        label: str | None = None,
        *,
        nearby: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically insert or update one row per key and return the written rows.

        The input may include the ``action`` column from ``changes.compare``; rows marked
        ``removed`` delete their key. Only the changes are written. They are compacted periodically
        so that a read never opens more than ``MAX_CHANGE_FOLDERS`` change folders.

        Once the changes supersede many base rows, a :meth:`mask` is written alongside them. This
        scans the base rows unless the caller passes ``nearby``, which must contain every base row
        in the key ranges of these changes and of all previously superseded keys.
        """
        if not self.key:
            raise ValueError(f"{self.folder.name} has no key to match changes by")
        write_folder = self._labelled("changes*", label)
        if not write_folder:
            target, write_number = self._next_write(
                self._changes(self._version()), label
            )
            write_folder = self.folder.temporary(PENDING_DIR)
            self._write_changes(changes_df, write_number, write_folder)
            if write_folder.glob(f"{ACTION}=*"):
                write_folder.move_to(target)
                write_folder = target
        self._fold_if_due()
        self._mask_if_due(nearby)
        self._on_write(self)
        return self._scan_changes(write_folder).drop(WRITE_NUMBER)

    def merge(
        self,
        source_df: DataFrame,
        label: str | None = None,
        keep_stored: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert the rows that differ from the stored ones, and return them with their ``action``.

        The base rows are scanned once. Those in the range of a source or superseded key are
        materialized and reused for both the comparison and the next :meth:`mask`. ``source_df`` is
        read several times, so it should be file-backed. ``keep_stored`` is passed to
        ``changes.compare``.
        """
        if not self.key:
            raise ValueError(f"{self.folder.name} has no key to match changes by")
        version, key = self._version(), self.key
        changes_folder = self._changes(version)
        source_df = source_df.select(self.schema.names)
        affected_keys_df = union_by_name(
            [source_df.select(key), self._hiding(changes_folder).select(key)]
        )
        overlapping_df = comparison.filter_overlapping_rows(
            self._plain_rows(version), affected_keys_df, key, exact=False
        )
        with materialized(overlapping_df, "nearby") as nearby_df:
            current_df = self._overlay(nearby_df, changes_folder)
            stored_df = comparison.filter_overlapping_rows(
                current_df, source_df, key, exact=False
            )
            diff_df = comparison.compare(
                source_df, stored_df, key, keep_stored=keep_stored
            )
            return self.upsert(
                comparison.filter_changed_rows(diff_df), label, nearby=nearby_df
            )

    def compact(self) -> None:
        """Rewrite the table as base files with all changes applied."""
        self.replace(self.read())

    def parts(self) -> tuple[list[Folder], list[tuple[str, Folder]]]:
        """Return the base row folders, and an ``(action, folder)`` pair per change partition."""
        version = self._version()
        origin_folders = [self._origin] if self._starts_from_origin(version) else []
        change_folders = self._changes(version).glob(f"*/{ACTION}=*")
        return origin_folders + version.glob("rows"), [
            (f.name.split("=")[1], f) for f in change_folders
        ]

    def mask(self) -> list[tuple[Folder, StructType]]:
        """Return the ``(folder, schema)`` pairs of the current mask, or an empty list if none.

        A mask consists of the key ranges (spans) that contain superseded base rows, and the rows
        to retain within those ranges. It lets a read avoid both broadcasting the superseded keys
        and shuffling the base rows. No mask is written while there are few superseded keys.
        """
        folder = self._mask_folder()
        if not folder.exists():
            return []
        bound_type = self.schema[self.key[-1]].dataType.simpleString()
        span_schema = StructType.fromDDL(
            f"span_bucket int, span_first {bound_type}, span_last {bound_type}"
        )
        return [(folder / "spans", span_schema), (folder / "spared", self.schema)]

    def _overlay(self, base_df: DataFrame, changes_folder: Folder) -> DataFrame:
        """Apply the changes to the base rows (merge-on-read)."""
        if not changes_folder.glob("*"):
            return base_df
        if mask := self.mask():
            spans_df, retained_df = (
                self._scan([folder], schema) for folder, schema in mask
            )
            unchanged_df = union_by_name(
                [spans.filter_outside_spans(base_df, spans_df, self.key), retained_df]
            )
        else:
            unchanged_df = base_df.join(
                self._hiding(changes_folder), self.key, "left_anti"
            )
        latest_df = self._net_changes(changes_folder).filter(col(ACTION) != REMOVED)
        return union_by_name([unchanged_df, latest_df]).select(base_df.columns)

    def _write_rows(self, df: DataFrame, target: Folder) -> None:
        df = conform_to_schema(df, self.schema)
        sorted_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        self._format.write(sorted_df, target.path)

    def _write_changes(
        self, changes_df: DataFrame, number: int, target: Folder
    ) -> None:
        conformed_df = conform_to_schema(
            changes_df,
            self.change_schema,
            defaults={ACTION: UPDATED, WRITE_NUMBER: number},
        )
        self._format.write(conformed_df, target.path, ACTION)

    def _refuse_duplicates(self, batch_df: DataFrame) -> None:
        keys_df = batch_df.select(*self.key)
        existing_keys_df = (
            self.read().join(keys_df, self.key, "left_semi").select(*self.key)
        )
        if (
            duplicate := keys_df.union(existing_keys_df)
            .groupBy(*self.key)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DuplicateKeyError(
                f"{self.folder.name} would hold the key {duplicate[:-1]} twice"
            )

    def _net_changes(self, changes_folder: Folder) -> DataFrame:
        """Return the latest change per key, treating an insert after a delete as an update."""
        changes_df = self._scan_changes(changes_folder / "*")
        if len(changes_folder.glob("*")) == 1:
            return changes_df
        action = col(ACTION)
        key_window = Window.partitionBy(*self.key)
        is_reinserted = (action == INSERTED) & bool_or(action != INSERTED).over(
            key_window
        )
        derived_columns = {
            "age": row_number().over(key_window.orderBy(desc(WRITE_NUMBER))),
            ACTION: when(is_reinserted, UPDATED).otherwise(action),
        }
        return changes_df.withColumns(derived_columns).filter("age = 1").drop("age")

    def _fold_if_due(self) -> None:
        version = self._version()
        changes_folder = self._changes(version)
        if len(changes_folder.glob("*")) < MAX_CHANGE_FOLDERS:
            return
        if self._is_heavy(changes_folder):
            self.compact()
            return
        staging_folder = self.folder.temporary(PENDING_DIR)
        compacted_folder, write_number = self._next_write(staging_folder, None)
        self._write_changes(
            self._net_changes(changes_folder), write_number, compacted_folder
        )
        staging_folder.move_to(version / f"changes-{write_number:05d}")

    def _mask_if_due(self, nearby: DataFrame | None) -> None:
        """Write a mask once the superseded keys exceed the broadcast limit.

        With ``nearby``, no base scan is needed, so the mask is written as soon as reads would
        otherwise shuffle the table.
        """
        version = self._version()
        target = self._mask_folder()
        changes_folder = self._changes(version)
        superseding_df = self._hiding(changes_folder)
        build_early = nearby is not None and self._hides_by_shuffle(changes_folder)
        if target.exists() or not (
            build_early or spans.exceeds_broadcast_limit(superseding_df)
        ):
            return
        base_df = self._plain_rows(version) if nearby is None else nearby
        staging_folder = self.folder.temporary(PENDING_DIR)
        spans_df = spans.build_key_spans(superseding_df, base_df, self.key)
        self._format.write(spans_df, (staging_folder / "spans").path)
        in_span_df = spans.filter_inside_spans(
            base_df, self._scan([staging_folder / "spans"], spans_df.schema), self.key
        )
        self._write_rows(
            in_span_df.join(superseding_df.hint("merge"), self.key, "left_anti"),
            staging_folder / "spared",
        )
        staging_folder.move_to(target)
        if self._is_heavy(target / "spared"):
            self.compact()

    def _hides_by_shuffle(self, changes_folder: Folder) -> bool:
        """Return whether the update and delete files exceed the session's broadcast threshold."""
        partitions = changes_folder.glob(f"*/{ACTION}={UPDATED}") + changes_folder.glob(
            f"*/{ACTION}={REMOVED}"
        )
        return sum(folder.size() for folder in partitions) > get_broadcast_threshold(
            self.folder.spark
        )

    def _is_heavy(self, folder: Folder) -> bool:
        """Return whether a folder is large enough, relative to the base files, to compact."""
        base_bytes = sum(
            base_folder.size() for base_folder in self._row_folders(self._version())
        )
        return folder.size() >= COMPACT_AT_SHARE * base_bytes

    def _mask_folder(self) -> Folder:
        version, write_number = self.state()
        return self.folder / f"{version:05d}/masks/{write_number:05d}"

    def _hiding(self, changes_folder: Folder) -> DataFrame:
        """Return the updates and deletes. Most changes are inserts, which supersede no base row."""
        return self._scan_changes(changes_folder / "*", (UPDATED, REMOVED))

    def _changes(self, version: Folder) -> Folder:
        """Return the active changes folder of a table version."""
        compacted_folders = version.glob("changes-*")
        return max(
            compacted_folders,
            key=lambda f: int(f.name.split("-")[1]),
            default=version / "changes",
        )

    def _version(self) -> Folder:
        latest_version = max(
            (int(folder.name) for folder in self.folder.glob("[0-9]*")), default=0
        )
        return self.folder / f"{latest_version:05d}"

    def _starts_from_origin(self, version: Folder) -> bool:
        return self._origin is not None and int(version.name) == 0

    def _row_folders(self, version: Folder) -> list[Folder]:
        origin_folders = [self._origin] if self._starts_from_origin(version) else []
        return origin_folders + version.glob("rows/*")

    def _plain_rows(self, version: Folder) -> DataFrame:
        return self._scan(self._row_folders(version), self.schema)

    def _labelled(self, kind: str, label: str | None) -> Folder | None:
        matches = self.folder.glob(f"[0-9]*/{kind}/[0-9]*.{label}") if label else []
        return matches[0] if matches else None

    def _next_write(self, parent: Folder, label: str | None) -> tuple[Folder, int]:
        if label and not label.isalnum():
            raise ValueError(f"the label {label!r} holds more than letters and digits")
        write_number = self.state()[1] + 1
        return (
            parent
            / (f"{write_number:05d}.{label}" if label else f"{write_number:05d}"),
            write_number,
        )

    def _scan_changes(
        self, write_glob: Folder, actions: Sequence[str] = (INSERTED, UPDATED, REMOVED)
    ) -> DataFrame:
        def scan_action(action: str) -> DataFrame:
            df = self._scan(write_glob.glob(f"{ACTION}={action}"), self.change_schema)
            return df.withColumn(ACTION, lit(action))

        return union_by_name(map(scan_action, actions))

    def _scan(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        return self._format.read(
            self.folder.spark, schema, *(folder.path for folder in folders)
        )
