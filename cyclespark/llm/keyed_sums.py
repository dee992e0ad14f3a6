"""Count the keys extracted from texts, and sum lookup table values over each text's keys.

For example, a language model is a lookup table from words or byte contexts to their costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    size,
    struct,
    xxhash64,
)

from cyclespark.llm.arrays import chunk_texts, lengths_to_offsets, to_lists
from cyclespark.llm.batches import limit_text_batch_size
from cyclespark.sources.folders import materialize

# Maps texts to their concatenated 64-bit keys and per-text key counts, which must be at least 1.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Maximum number of distinct keys that a task buffers before flushing.
KEYS_PER_TASK = 2_000_000
MAX_BROADCAST_KEYS = 2_000_000
DOCUMENT = "struct<doc_id: long, text_hash: long>"


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, count_filter: Column
) -> DataFrame:
    """Return every ``key`` in ``text``, with its ``count`` over rows matching ``count_filter``."""
    limit_text_batch_size(documents.sparkSession)

    def count_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for weight in (True, False):
                for chunk in chunk_texts(
                    batch["text"].filter(pc.equal(batch["counted"], weight))
                ):
                    keys, counts = np.unique(extract_keys(chunk)[0], return_counts=True)
                    yield keys, counts * weight

    return (
        documents.select("text", coalesce(count_filter, lit(False)).alias("counted"))
        .mapInArrow(
            lambda batches: _merge_counts(count_chunks(batches)), "key long, count long"
        )
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def sum_values(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    lookup: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``document``, ``n_keys`` and the sum of each value column over its keys.

    ``lookup`` is the output of ``count_keys`` with extra value columns of type double.
    ``document`` holds ``doc_id`` and a text hash, so it works as a join key even if ids repeat.

    Up to ``max_broadcast_keys`` of the most frequent keys are broadcast and summed map-side, and
    the remaining rare keys are joined. This avoids shuffling texts or hot keys, and supports a
    lookup table of any size.
    """
    lookup = materialize(lookup, "model")
    value_cols = [name for name in lookup.columns if name not in ("key", "count")]
    is_frequent = _is_frequent_key(lookup, max_broadcast_keys)
    frequent_lookup = lookup.where(is_frequent).drop("count").toArrow().combine_chunks()
    lookup_bc = documents.sparkSession.sparkContext.broadcast(frequent_lookup)

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(lookup_bc.value["key"].to_numpy())
        values = {
            name: np.append(lookup_bc.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in batches:
            document_keys = batch["document"]
            for chunk in chunk_texts(batch["text"]):
                keys, lengths = extract_keys(chunk)
                positions, offsets = index.get_indexer(keys), lengths_to_offsets(
                    lengths
                )
                rare_idx = np.flatnonzero(positions < 0)
                columns = {
                    "document": document_keys[: len(chunk)],
                    "n_keys": lengths,
                    "rare": to_lists(
                        keys[rare_idx], np.diff(np.searchsorted(rare_idx, offsets))
                    ),
                    **{
                        c: np.add.reduceat(v[positions], offsets[:-1])
                        for c, v in values.items()
                    },
                }
                yield pa.record_batch(columns)
                document_keys = document_keys[len(chunk) :]

    document_key = struct(col("doc_id").cast("long"), xxhash64("text")).cast(DOCUMENT)
    schema = f"document {DOCUMENT}, n_keys long, rare array<long>"
    frequent_sums = materialize(
        documents.select(document_key.alias("document"), "text").mapInArrow(
            sum_frequent_values,
            ", ".join([schema, *[f"{name} double" for name in value_cols]]),
        ),
        "common-sums",
    )
    rare_sums = (
        frequent_sums.where(size("rare") > 0)
        .dropDuplicates(["document"])
        .select("document", explode("rare").alias("key"))
        .join(lookup.where(~is_frequent), "key")
        .groupBy("document")
        .agg(struct(*[F.sum(name).alias(name) for name in value_cols]).alias("rest"))
    )
    totals = [
        (col(c) + coalesce(col("rest")[c], lit(0.0))).alias(c) for c in value_cols
    ]
    return frequent_sums.join(rare_sums, "document", "left").select(
        "document", "n_keys", *totals
    )


def _is_frequent_key(lookup: DataFrame, limit: int) -> Column:
    """Build a predicate on ``count`` that selects at most ``limit`` of the most frequent keys."""
    log_count = floor(log2(col("count") + 1))
    for bucket, n_keys in sorted(
        lookup.groupBy(log_count).count().collect(), reverse=True
    ):
        limit -= n_keys
        if limit < 0:
            return log_count > bucket
    return lit(True)


def _merge_counts(
    partial_counts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum the counts of sorted keys in bounded memory. A key may be emitted more than once."""

    def sum_by_key(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return keys[starts], np.add.reduceat(counts[order], starts)

    buffer = []
    for chunk_counts in partial_counts:
        buffer.append(chunk_counts)
        if sum(len(keys) for keys, _ in buffer) > KEYS_PER_TASK:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0][0]) > KEYS_PER_TASK // 2:
                yield pa.record_batch(list(buffer.pop()), ["key", "count"])
    if buffer:
        yield pa.record_batch(list(sum_by_key(buffer)), ["key", "count"])
