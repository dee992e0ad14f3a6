"""Time-series train/test splits in which training data always precedes test data.

A *history* is one row whose ``months`` array holds a group's rows in date order. A *split* is one
row with two slices of that array, ``train`` and ``test``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    make_date,
    size,
    sort_array,
    struct,
    transform,
    year,
)

from cyclespark.schemas import ECONOMY_KEY
from cyclespark.session import limit_arrow_batch_size


def fold_test_size(num_rows: Column, num_folds: int) -> Column:
    """Return the number of test rows per fold, or 0 if there are too few rows to split."""
    return floor(num_rows / (num_folds + 1)).cast("int")


def fold_train_size(num_rows: Column, fold: Column | int, num_folds: int) -> Column:
    """Return the number of rows before the test set of ``fold``. The first fold gets the remainder."""
    return num_rows - (num_folds - fold) * fold_test_size(num_rows, num_folds)


def count_positives(months_col: str) -> Column:
    """Count the months with target 1 in an array column."""
    return size(array_remove(col(months_col)["target"], 0)).cast("bigint")


def has_both_classes(months_col: str) -> Column:
    """Check that an array of months contains both target classes, as required to fit a model."""
    targets = col(months_col)["target"]
    return array_contains(targets, 0) & array_contains(targets, 1)


def collect_histories(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ECONOMY_KEY
) -> DataFrame:
    """Collect monthly rows into one history per key, keeping the date, ``columns`` and the target.

    Each output row is tens of kilobytes, so this also limits the size of Arrow batches sent to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    month = struct("obs_date", *columns, "target")
    return df.groupBy(*keys).agg(sort_array(collect_list(month)).alias("months"))


def _split_fold(
    histories: DataFrame, fold: Column | int, num_folds: int, gap: Column | int
) -> DataFrame:
    num_rows = size("months")
    train_size = fold_train_size(num_rows, fold, num_folds)
    test_size = fold_test_size(num_rows, num_folds)
    split_cols = {
        "train": F.slice("months", 1, greatest(train_size - gap, lit(0))),
        "test": F.slice("months", train_size + 1, test_size),
    }
    return histories.filter(test_size > 0).withColumns(split_cols).drop("months")


def walk_forward_splits(
    histories: DataFrame, num_folds: int, gaps: Sequence[int] = (0,)
) -> DataFrame:
    """Build one expanding-window split per ``gap`` and ``fold``, skipping too-short histories.

    Labels are forward-looking, so the last training labels leak information from the first test
    months. A gap equal to the label horizon excludes those rows.
    """
    exploded = histories.withColumn("gap", explode(lit(list(gaps)))).withColumn(
        "fold", explode(lit(list(range(num_folds))))
    )
    return _split_fold(exploded, col("fold"), num_folds, col("gap"))


def holdout_split(histories: DataFrame, num_folds: int) -> DataFrame:
    """Return the last walk-forward split, which tests on the most recent months."""
    return _split_fold(histories, num_folds - 1, num_folds, gap=0)


def yearly_splits(histories: DataFrame, horizon: int) -> DataFrame:
    """Build one split per calendar year, training on months whose label was known before that year."""
    years = array_distinct(transform("months", lambda month: year(month["obs_date"])))
    train_cutoff = add_months(make_date("year", lit(1), lit(1)), -horizon)
    split_cols = {
        "train": F.filter(
            "months", lambda month: month["obs_date"] < col("unsettled_from")
        ),
        "test": F.filter(
            "months", lambda month: year(month["obs_date"]) == col("year")
        ),
    }
    return (
        histories.withColumn("year", explode(years))
        .withColumn("unsettled_from", train_cutoff)
        .withColumns(split_cols)
        .drop("months", "unsettled_from")
    )


def describe_splits(splits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row counts, positive counts and test date range of each split."""
    return splits.select(
        *keys,
        size("train").cast("bigint").alias("train_rows"),
        count_positives("train").alias("train_positives"),
        size("test").cast("bigint").alias("test_rows"),
        count_positives("test").alias("test_positives"),
        array_min("test.obs_date").alias("test_start"),
        array_max("test.obs_date").alias("test_end"),
    )
