"""Find the stored rows that may match a set of keys, without shuffling the stored rows.

A key consists of the series columns followed by a date column. Series are hashed into a fixed
number of buckets, and a *span* is the min-to-max date range of the keys in one bucket. The spans
are small enough to broadcast for any number of keys, and rows outside them cannot match a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

# Tables persist their spans, so the bucket count is part of the storage format.
BUCKETS = 2**19
# Spark estimates broadcast size from file size, but keys are tens of times larger in memory.
MAX_BROADCAST_KEYS = 100_000


def exceeds_broadcast_limit(keys_df: DataFrame) -> bool:
    """Return whether the keys are too many to broadcast and need a span join. Triggers a count."""
    return keys_df.count() > MAX_BROADCAST_KEYS


def build_key_spans(
    keys_df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the spans of ``keys_df``, casting to the column types of ``stored`` before hashing."""
    typed_keys = keys_df.select(
        [col(name).cast(stored.schema[name].dataType) for name in key]
    )
    return typed_keys.groupBy(expr(_build_bucket_expr(key)).alias("span_bucket")).agg(
        F.min(key[-1]).alias("span_first"), F.max(key[-1]).alias("span_last")
    )


def build_span_condition(key: Sequence[str]) -> str:
    """Build the SQL predicate that checks whether a row falls within a span."""
    return f"{_build_bucket_expr(key)} = span_bucket AND `{key[-1]}` BETWEEN span_first AND span_last"


def filter_inside_spans(
    stored: DataFrame, spans: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that fall within a span."""
    return stored.join(broadcast(spans), expr(build_span_condition(key)), "left_semi")


def filter_outside_spans(
    stored: DataFrame, spans: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows outside all spans, the complement of :func:`filter_inside_spans`."""
    return stored.join(broadcast(spans), expr(build_span_condition(key)), "left_anti")


def _build_bucket_expr(key: Sequence[str]) -> str:
    hash_args = ", ".join(f"`{name}`" for name in key[:-1]) or "0"
    return f"(hash({hash_args}) & {BUCKETS - 1})"
