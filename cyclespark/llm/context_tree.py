"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has its own
context tree over the preceding bytes, most recent first. Each node averages two models of the bits
seen in its context: its own Krichevsky-Trofimov (KT) estimate and the product of its children's
weighted probabilities. A bit is predicted by mixing the estimates at all depths by their posterior
weights. The trees are trained on all training texts and then frozen.

Spark counts every context and byte in the corpus. The subtrees below the last two bytes are
independent, and are weighted in parallel. Only the two levels above them, 65,280 nodes at most,
are weighted on the driver.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from cyclespark.llm.arrays import strings_to_bytes
from cyclespark.llm.keyed_sums import MAX_BROADCAST_KEYS, count_keys, sum_values
from cyclespark.sources.folders import materialize

DEPTH = 4
SUBTREE_DEPTH = 2
GRAMS_PER_SHARD = 100_000
# This byte never occurs in UTF-8. It pads the initial context and is coded as the end-of-text marker.
BOUNDARY = b"\xff"
NODE_SCHEMA = "key long, zeros double, ones double, log_weighted double"


class TreeNodes(NamedTuple):
    """Tree nodes. A key packs the decision, then the context, so the parent key is ``key >> 8``."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def compute_code_lengths(
    documents: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``document``, ``n_bytes``, ``code_bits`` and ``bits_per_byte`` for each row.

    The model is trained on the rows where ``is_training`` is true, with contexts of ``depth``
    bytes, and scores all rows. ``code_bits`` is the negative log2 probability of the whole text,
    including the end-of-text marker, which ``n_bytes`` also counts. Each subtree must fit in one
    task, and has at most ``256 ** (depth - 1)`` leaves regardless of corpus size.

    ``document`` holds ``doc_id`` and a hash of ``text``; other columns are ignored. A null text is
    treated as empty and a null ``is_training`` as false. Without training rows every byte costs
    eight bits. Duplicate rows are each counted and returned, and empty input gives empty output.
    """
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"the depth must be {SUBTREE_DEPTH} to 6 bytes")
    extract_ngrams = partial(_extract_ngrams, depth=depth)
    counts = materialize(
        count_keys(documents, extract_ngrams, is_training), "context-counts"
    )
    return (
        sum_values(
            documents,
            extract_ngrams,
            _compute_ngram_costs(counts, depth),
            max_broadcast_keys,
        )
        .withColumnRenamed("n_keys", "n_bytes")
        .withColumn("bits_per_byte", col("code_bits") / col("n_bytes"))
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its context into one integer, with the oldest byte least significant."""
    prefix, suffix, separator = (
        pa.scalar(BOUNDARY * count, pa.large_binary()) for count in (depth, 1, 0)
    )
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    data, offsets = strings_to_bytes(padded)
    byte_windows = np.ndarray(len(data), "<i8", data.tobytes() + bytes(8), strides=1)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    return (byte_windows & (1 << 8 * (depth + 1)) - 1)[within_text], np.diff(
        offsets
    ) - depth


def _compute_ngram_costs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the ``code_bits`` of every counted n-gram under the weighted trees."""
    last_bytes = shiftright("key", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        256**SUBTREE_DEPTH - 1
    )
    shard = pmod(xxhash64(last_bytes), lit(counts.count() // GRAMS_PER_SHARD + 8))
    shards = counts.withColumn("shard", shard).groupBy("shard")

    def compute_subtree_roots(ngrams: pa.Table) -> pa.Table:
        roots = [_weight_subtrees(ngrams, depth, bit)[-1] for bit in range(8)]
        return pa.table(list(map(np.concatenate, zip(*roots))), TreeNodes._fields)

    # Sibling nodes are only used through their sums, so aggregate them before collecting.
    sibling_sums = (
        shards.applyInArrow(compute_subtree_roots, NODE_SCHEMA)
        .groupBy(shiftright("key", 8).alias("key"))
        .sum(*TreeNodes._fields[1:])
        .toArrow()
    )
    top_nodes = TreeNodes(
        *(column.to_numpy() for column in sibling_sums.sort_by("key").columns)
    )
    top_estimate, top_residual = np.zeros((2, 256**SUBTREE_DEPTH))
    top_estimate[top_nodes.key], top_residual[top_nodes.key], _ = _weight_tree_levels(
        top_nodes, SUBTREE_DEPTH
    )

    def compute_shard_costs(ngrams: pa.Table) -> pa.Table:
        keys = ngrams["key"].to_numpy()
        code_bits = np.zeros(len(ngrams))
        for bit in range(8):
            leaves, is_one = _bit_decisions(keys, depth, bit)
            top_keys = leaves >> 8 * (depth - SUBTREE_DEPTH + 1)
            prob_one = (
                top_estimate[top_keys]
                + top_residual[top_keys] * _weight_subtrees(ngrams, depth, bit)[0]
            )
            code_bits -= np.log2(np.where(is_one, prob_one, 1 - prob_one))
        return pa.table({"key": keys, "count": ngrams["count"], "code_bits": code_bits})

    return shards.applyInArrow(
        compute_shard_costs, "key long, count long, code_bits double"
    )


def _bit_decisions(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """For one bit of each n-gram's last byte, return the leaf that predicts it and its value."""
    byte, context = np.divmod(ngrams, 1 << 8 * depth)
    decision = (byte + 256) >> 8 - bit
    return decision << 8 * depth | context, byte >> 7 - bit & 1


def _weight_subtrees(
    ngrams: pa.Table, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray, TreeNodes]:
    leaves, is_one = _bit_decisions(ngrams["key"].to_numpy(), depth, bit)
    counts = ngrams["count"].to_numpy()
    leaf_counts = TreeNodes(leaves, counts * (1 - is_one), counts * is_one, None)
    return _weight_tree_levels(leaf_counts, depth - SUBTREE_DEPTH + 1)


def _weight_tree_levels(
    nodes: TreeNodes, n_levels: int
) -> tuple[np.ndarray, np.ndarray, TreeNodes]:
    """Aggregate ``nodes`` by key and weight ``n_levels`` levels bottom-up towards the root.

    Returns, per input row, these levels' contribution to the probability of a 1 and the residual
    weight left for deeper levels, followed by the nodes of the highest level.
    """
    ancestor_idx = np.arange(len(nodes.key))
    estimate = np.zeros(len(ancestor_idx))
    residual = np.ones(len(ancestor_idx))
    for _ in range(n_levels):
        keys, group_idx = np.unique(nodes.key, return_inverse=True)
        zeros = np.bincount(group_idx, nodes.zeros)
        ones = np.bincount(group_idx, nodes.ones)
        log_kt = _log_kt(zeros, ones)
        if nodes.log_weighted is None:
            log_weighted = log_kt
            stop_prob = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(group_idx, nodes.log_weighted))
            log_weighted = log_total - math.log(2)
            stop_prob = np.exp(log_kt - log_total)
        ancestor_idx = group_idx[ancestor_idx]
        node_estimate = stop_prob * (ones + 0.5) / (zeros + ones + 1)
        estimate = (
            node_estimate[ancestor_idx] + (1 - stop_prob[ancestor_idx]) * estimate
        )
        residual = (1 - stop_prob[ancestor_idx]) * residual
        nodes = TreeNodes(keys >> 8, zeros, ones, log_weighted)
    return estimate, residual, nodes._replace(key=keys)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    unique_args, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    lgamma_zeros, lgamma_ones, lgamma_total = np.fromiter(
        map(math.lgamma, unique_args), float
    )[inverse]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
