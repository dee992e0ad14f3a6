"""Join helpers, including as-of joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    last,
    lit,
    min_by,
    sequence,
    struct,
)

from cyclespark.schemas import ECONOMY_KEY, SERIES_KEY

NUM_SALT_BUCKETS = 2**4


def salted_join(
    skewed_df: DataFrame,
    economy_df: DataFrame,
    salt_by: str = "indicator_code",
    on: Sequence[str] = ECONOMY_KEY,
) -> DataFrame:
    """Join each series or ticker in ``skewed_df`` to its economy's few rows in ``economy_df``.

    The join key is salted with a hash of ``salt_by`` to spread the largest economy over several
    tasks. Both sides then get a dedicated shuffle, which adaptive query execution also requires
    to split any partitions that are still skewed.
    """
    # Unlike modulo, a bitmask is not nullable, so Spark pushes no null filter down into skewed_df.
    salted_df = skewed_df.withColumn(
        "salt", F.hash(salt_by).bitwiseAND(NUM_SALT_BUCKETS - 1)
    )
    replicated_df = economy_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would
    # broadcast every copy.
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"]).drop("salt")


def get_distinct_series(observations: DataFrame) -> DataFrame:
    """Return the distinct series keys in ``observations``."""
    return observations.select(*SERIES_KEY).distinct()


def build_series_lookup(indicators: DataFrame, *columns: str) -> DataFrame:
    """Return one row per series in the dimension table, with ``indicator_id`` and the given columns.

    Duplicate series are resolved by keeping the row with the lowest ID.
    """
    return indicators.groupBy(*SERIES_KEY).agg(
        F.min("indicator_id").alias("indicator_id"),
        *[min_by(column, "indicator_id").alias(column) for column in columns],
    )


def with_indicator_name(df: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``indicator_name`` by joining on ``indicator_id``, dropping unmatched rows."""
    return df.join(indicators.select("indicator_id", "indicator_name"), "indicator_id")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_date: str,
    right_date: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    With ``forward``, match the earliest right row on or after that date instead. There is no limit
    on the date gap, null values in the matched row are not skipped, and unmatched left rows get
    nulls. Right dates must be unique within a key.

    Both sides are unioned, sorted per key and scanned once, which avoids a many-to-many join.
    """
    right_cols = [column for column in right.columns if column not in on]
    candidates_df = right.select(
        *on, col(right_date).alias(left_date), struct(*right_cols).alias("asof_match")
    )
    is_left = col("asof_match").isNull()
    running_window = (
        Window.partitionBy(*on)
        .orderBy(desc(left_date) if forward else asc(left_date), "asof_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("asof_is_left", is_left)
        .withColumn(
            "asof_match", last("asof_match", ignorenulls=True).over(running_window)
        )
        .filter("asof_is_left")
        .select(*left.columns, "asof_match.*")
    )
