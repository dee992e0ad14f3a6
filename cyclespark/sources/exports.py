"""Atomic, write-once exports: the target folder appears only after the write completes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cyclespark.sources.folders import PENDING_DIR, Folder
from cyclespark.sources.formats import PARQUET, FileFormat


def export(
    df: DataFrame,
    target: Folder,
    file_format: FileFormat = PARQUET,
    split_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a folder that must not exist yet, and return the written rows."""
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    staging_folder = target.parent.temporary(PENDING_DIR)
    file_format.write(df, staging_folder.path, split_by)
    staging_folder.move_to(target)
    return file_format.read(df.sparkSession, df.schema, target.path).select(df.columns)


def export_partitioned(
    df: DataFrame, target: Folder, partition_column: str
) -> DataFrame:
    """Export a DataFrame partitioned by a non-null string column.

    Filters on that column then benefit from partition pruning.
    """
    # Spark writes empty strings to the null partition, so restore them after reading.
    return export(df, target, split_by=partition_column).fillna("", [partition_column])
