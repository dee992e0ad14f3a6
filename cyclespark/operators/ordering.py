"""Helpers for partition sizing, latest-record selection, global sorting and running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, spark_partition_id

from cyclespark.session import limit_scan_partition_size
from cyclespark.sources.folders import materialize

ROWS_PER_TASK = 1_000_000
MIN_TASKS = 8


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to keep their size bounded. Triggers a row count.

    Spark sizes tasks by compressed bytes, but observations take over ten times that space in a sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), parallelism, MIN_TASKS)


def repartition_by_key(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, a number that by default scales with the row count.

    Also limits the scan partition size, because a task that writes to more than 200 shuffle
    partitions buffers all of its rows.
    """
    limit_scan_partition_size(df.sparkSession)
    return df.repartition(tasks or estimate_num_partitions(df), *keys)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], date: str = "obs_date"
) -> DataFrame:
    """Return the latest record for each key, preserving nulls. Dates must be unique within a key.

    This uses an aggregation, so only one row per key and input split is shuffled.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        *[max_by(column, date).alias(column) for column in value_cols]
    )
    return latest_df.select(df.columns)


def with_range_ids(df: DataFrame, *keys: str, ranges: int | None = None) -> DataFrame:
    """Range-partition the rows into similarly sized partitions and add an ascending ``range_id``.

    By default, the number of ranges depends on the data size. Range boundaries are sampled, so the
    result is materialized to keep them stable across task retries.
    """
    partitioned_df = (
        df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    )
    return materialize(
        partitioned_df.withColumn("range_id", spark_partition_id()), "ranges"
    )


def assign_sort_ranges(
    groups: DataFrame, *sort_cols: str, ranges: int | None = None
) -> DataFrame:
    """Add the ``range_id`` used by :func:`sort_with_range_ids` to a small table of groups."""
    return with_range_ids(
        groups, *sort_cols, ranges=ranges or _get_shuffle_partitions(groups)
    )


def sort_with_range_ids(
    df: DataFrame, *sort_cols: str, ranges: int | None = None
) -> DataFrame:
    """Sort rows globally using the ``range_id`` joined in from a smaller table.

    A regular sort samples its input to find range boundaries, and so computes or shuffles it twice.
    ``ranges`` must match the value passed to :func:`assign_sort_ranges`.
    """
    ranges = ranges or _get_shuffle_partitions(df)
    return (
        df.repartitionById(ranges, "range_id")
        .drop("range_id")
        .sortWithinPartitions(*sort_cols)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<amount>`` and ``total_<amount>`` per key, for groups of any size.

    Running totals include the current row and follow ascending ``order_col``, which must be unique
    within a key.

    A plain window would process each group in a single task. Instead, the rows are
    range-partitioned, summed within each range, and offset by the totals of the preceding ranges.
    """
    ranged_df = with_range_ids(df, *keys, order_col)
    range_key = [*keys, "range_id"]
    key_window = Window.partitionBy(*keys).orderBy("range_id")
    preceding_ranges = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        ranged_df.groupBy(*range_key)
        .agg(*[F.sum(c).alias(c) for c in amount_cols])
        .select(
            *range_key,
            *[
                coalesce(F.sum(c).over(preceding_ranges), lit(0)).alias(f"running_{c}")
                for c in amount_cols
            ],
            *[F.sum(c).over(all_ranges).alias(f"total_{c}") for c in amount_cols],
        )
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
        for c in amount_cols
    }
    # The window already needs a shuffle on range_key, and a shuffle hash join shares it.
    return (
        ranged_df.join(offsets_df.hint("shuffle_hash"), range_key)
        .withColumns(running_totals)
        .drop("range_id")
    )


def with_row_numbers(
    df: DataFrame, order_col: str, name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, ordered by the unique ``order_col``."""
    ones_df = df.withColumns({"whole_table": lit(True), "row": lit(1)})
    numbered_df = with_running_totals(ones_df, ["whole_table"], order_col, ["row"])
    return numbered_df.select(*df.columns, (col("running_row") + after).alias(name))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
