"""Join helpers that avoid shuffling document text where possible and handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cyclespark.sources.folders import materialize

MAX_BROADCAST_ROWS = 500_000
NUM_SALTS = 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    materialized = materialize(df, "join-side")
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def filter_by_doc_id(documents: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents in ``doc_ids``, using a null-safe join."""
    ids = broadcast_if_small(doc_ids.select("doc_id").distinct())
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents that match a rejected row on both ``doc_id`` and ``text_hash``.

    Including the hash in the join key preserves other texts that share a duplicate or null id.
    """
    keys = broadcast_if_small(rejected.select("doc_id", "text_hash").distinct())
    same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
    same_text = xxhash64(documents["text"]) == keys["text_hash"]
    return documents.join(keys, same_id & same_text, "anti")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting to spread hot keys across tasks.

    Lookup rows are replicated only for the salts their key actually has, so rare keys stay cheap.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")
