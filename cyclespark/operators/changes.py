"""Change detection between incoming and stored rows, matched by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from cyclespark.operators.selection import union_by_name
from cyclespark.operators.spans import (
    filter_inside_spans,
    filter_outside_spans,
    build_key_spans,
    exceeds_broadcast_limit,
)
from cyclespark.sources.folders import materialize

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "removed"
KEPT = "kept"


def filter_overlapping_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], *, exact: bool = True
) -> DataFrame:
    """Return the stored rows within the date span of the incoming rows for the same series.

    ``key`` lists the series columns followed by the date column. Only the returned rows can share
    a key with an incoming row. The spans are materialized so Spark knows their size. If they are
    small enough to broadcast, the stored table is filtered without a shuffle. Otherwise it is
    pre-filtered with a bounded number of coarser spans, and only the remaining rows are shuffled.

    With ``exact=False``, only the coarser spans are applied. This never shuffles stored rows, but
    also returns rows of series that share a bucket with an incoming series.
    """
    if not exact:
        return filter_inside_spans(stored, build_key_spans(incoming, stored, key), key)
    *series_cols, date_col = key
    bounds = F.min(date_col).alias("first"), F.max(date_col).alias("last")
    spans = materialize(incoming.groupBy(*series_cols).agg(*bounds), "spans")
    if exceeds_broadcast_limit(spans):
        endpoints = spans.withColumn(date_col, explode(array("first", "last")))
        stored, spans = filter_inside_spans(
            stored, build_key_spans(endpoints, stored, key), key
        ), spans.hint("merge")
    same_series = [stored[column] == spans[column] for column in series_cols]
    within_span = stored[date_col].between(spans["first"], spans["last"])
    return stored.join(spans, [*same_series, within_span], "left_semi")


def compare(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    *,
    keep_stored: Sequence[str] = (),
    remove_absent: bool = False,
) -> DataFrame:
    """Label each incoming row with the ``action`` that upserting it would perform.

    Keys must be unique on both sides. A row is ``kept`` if all compared columns equal the stored
    values, using null-safe equality.

    Args:
        keep_stored: Columns excluded from the comparison. They retain any non-null stored value.
        remove_absent: Also return stored keys missing from the incoming rows, as ``removed``.
    """
    value_cols = [column for column in incoming.columns if column not in key]
    compared_cols = [column for column in value_cols if column not in keep_stored]
    new_df = incoming.select(*key, struct(*value_cols).alias("new"))
    old_df = stored.select(*key, struct(*value_cols).alias("old"))
    is_unchanged = struct(*[f"new.{c}" for c in compared_cols]).eqNullSafe(
        struct(*[f"old.{c}" for c in compared_cols])
    )
    action = (
        when(col("old").isNull(), INSERTED)
        .when(col("new").isNull(), REMOVED)
        .when(is_unchanged, KEPT)
        .otherwise(UPDATED)
    )
    merged_values = [
        (
            coalesce(f"old.{c}", f"new.{c}") if c in keep_stored else col(f"new.{c}")
        ).alias(c)
        for c in value_cols
    ]
    joined_df = new_df.join(old_df, list(key), "full" if remove_absent else "left")
    return joined_df.select(*key, *merged_values, action.alias(ACTION))


def filter_changed_rows(diff_df: DataFrame) -> DataFrame:
    """Return the inserted, updated and removed rows from the output of :func:`compare`."""
    return diff_df.filter(col(ACTION) != KEPT)


def with_merge_actions(
    df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table with its ``action`` from ``changes``, defaulting to ``kept``.

    If the changes are too large to broadcast, only rows within their key spans are shuffled.
    """
    actions_df = changes.select(*key, ACTION)
    if exceeds_broadcast_limit(actions_df):
        spans = materialize(build_key_spans(actions_df, df, key), "spans")
        in_span_df = filter_inside_spans(df, spans, key).join(
            actions_df.hint("merge"), list(key), "left"
        )
        labelled_df = union_by_name([in_span_df, filter_outside_spans(df, spans, key)])
    else:
        labelled_df = df.join(actions_df, list(key), "left")
    return labelled_df.select(*df.columns, coalesce(ACTION, lit(KEPT)).alias(ACTION))
