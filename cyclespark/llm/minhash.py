"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign each document to one posting list per (coordinate, value) pair. List lengths are
   estimated in a fixed-size counter table, which gives a global order by approximate length.
3. Prefix filtering: two documents with ``T`` collisions must share a list that is outside the
   last ``T - 1`` of both. Each document is indexed only in its remaining lists, which prunes the
   lists of common phrases. This holds for any global order, so an inaccurate length estimate
   affects runtime but not recall.
4. Skip merging (``signatures``): count collisions for each pair in a merged list, probing the
   sketch stored in each posting for the long lists. Pairs with at least ``T`` collisions are
   retained as a spanning forest instead of a full pair list.
5. Verify edges against the full shingle sets within each connected component of candidates.

If a list or group is too large for one task, its members are first compared with a pivot, the
most typical member. Members that match the pivot are already connected and need not be compared
with each other; the rest are compared with all members in tiles. Group sizes are not capped, and
the cost for a large group of near-identical documents is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from cyclespark.llm.arrays import to_lists, to_matrix
from cyclespark.llm.batches import limit_text_batch_size
from cyclespark.llm.components import EDGE_SCHEMA, connected_components
from cyclespark.llm.joins import broadcast_if_small, filter_by_doc_id, salted_left_join
from cyclespark.llm.signatures import (
    LOW_BITS_MASK,
    VALUES_PER_LONG,
    SIGNATURE_SCHEMA,
    MinHash,
)
from cyclespark.llm.tiles import assign_tiles, map_tiles
from cyclespark.sources.folders import materialize

DOCUMENTS_PER_BLOCK = 512
# A document uses one unit of block capacity per this many shingles, rounded up.
SHINGLES_PER_DOCUMENT = 1024
# A posting list key packs the coordinate above a 32-bit value. Length goes above both, for sorting.
LIST_BITS = 40
MAX_RANK = 2 ** (63 - LIST_BITS) - 1
# Posting lists share this many counters, which bounds the broadcast regardless of corpus size.
NUM_COUNTERS = 2**22


def find_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. Text shorter than a shingle
    yields a single shingle of all its words. Two documents share an edge if the Jaccard similarity
    of their shingle sets meets the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``.

    Rows with null text, no words or a null id never match and are kept. Rows with duplicate ids
    are all returned and share a component, except that a row whose shingle set is identical to
    that of a smaller id joins that id's component. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input returns an empty DataFrame.
    """
    return _cluster_documents(documents, method, block_documents).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep one document per connected component, preserving all columns.

    Among kept rows with the same id, prefer the most shingles, then the shortest text. Remaining
    ties are broken by row content.
    """
    clusters = _cluster_documents(documents, method, DOCUMENTS_PER_BLOCK).filter(
        col("doc_id").isNotNull()
    )
    ids_to_deduplicate = materialize(
        clusters.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1"),
        "duplicate-ids",
    )
    unique_documents = filter_by_doc_id(documents, ids_to_deduplicate, "anti")
    repeated_ids = ids_to_deduplicate.filter("kept")
    if repeated_ids.isEmpty():
        return unique_documents

    candidates = materialize(
        filter_by_doc_id(documents, repeated_ids, "semi")
        .select("doc_id", struct("*").alias("row"), _compute_signature(method))
        .select("doc_id", "row", "signature.size", "signature.digest"),
        "repeated-ids",
    )
    ranking_window = Window.partitionBy("doc_id").orderBy(
        desc("size"), length("row.text"), col("row").cast("string")
    )
    return unique_documents.union(
        candidates.join(
            clusters.filter("kept").select("doc_id", "digest"),
            ["doc_id", "digest"],
            "semi",
        )
        .withColumn("rank", row_number().over(ranking_window))
        .filter("rank = 1")
        .select("row.*")
    )


def _compute_signature(method: MinHash) -> Column:
    return arrow_udf(lambda texts: method.sign(texts), SIGNATURE_SCHEMA)("text").alias(
        "signature"
    )


def _cluster_documents(
    documents: DataFrame, method: MinHash, block_documents: int
) -> DataFrame:
    """Return the ``find_near_duplicates`` columns plus the ``digest`` of each shingle set."""
    limit_text_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    signatures = texts.select("id", _compute_signature(method)).select(
        "id", "signature.*"
    )
    materialized_signatures = materialize(signatures, "signed")
    distinct_sets = materialize(
        materialized_signatures.filter("size > 0 AND id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"), *[first(c).alias(c) for c in ("values", "sketch")]
        ),
        "distinct-sets",
    )
    prefixes = materialize(_compute_prefixes(distinct_sets, method), "prefixes")
    groups = connected_components(
        _find_candidate_edges(prefixes, method, block_documents)
    )
    roots = connected_components(
        _verify_candidate_edges(texts, prefixes, groups, method, block_documents)
    )

    root_by_digest = distinct_sets.join(roots, "id", "left").select(
        "digest", coalesce("root", "id").alias("root")
    )
    component_id = when(col("id").isNotNull(), coalesce("root", "id"))
    members = materialized_signatures.select("id", "size", "digest")
    return salted_left_join(members, root_by_digest, "digest", spread_by="id").select(
        col("id").alias("doc_id"),
        col("size").cast("long").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        "digest",
    )


def _compute_prefixes(distinct_sets: DataFrame, method: MinHash) -> DataFrame:
    """Compute each document's ``prefix`` of posting list keys, shortest lists first.

    The high bits of each entry hold an upper bound on the list's length. ``typicality`` increases
    with the lengths of all the document's lists, so it is highest for a group's central members.
    """
    counts = (
        distinct_sets.select(explode("values").alias("value"))
        .groupBy(pmod("value", lit(NUM_COUNTERS)).alias("counter"))
        .agg(least(count("*"), lit(MAX_RANK)).cast("int").alias("length"))
        .filter("length > 1")
        .toArrow()
    )
    counters = np.ones(NUM_COUNTERS, np.int32)
    counters[counts["counter"].to_numpy()] = counts["length"].to_numpy()
    broadcast_counters = distinct_sets.sparkSession.sparkContext.broadcast(counters)
    prefix_length = method.coordinates - method.min_collisions + 1

    @arrow_udf("typicality int, prefix array<long>")
    def build_prefix(signatures: pa.Array) -> pa.Array:
        values = to_matrix(signatures, method.coordinates).astype(np.uint32)
        lengths = broadcast_counters.value[values % NUM_COUNTERS].astype(np.int64)
        sorted_keys = np.sort(
            lengths << LIST_BITS | np.arange(method.coordinates) << 32 | values
        )
        columns = {
            "typicality": np.frexp(lengths)[1].sum(axis=1, dtype=np.int32),
            "prefix": to_lists(sorted_keys[:, :prefix_length]),
        }
        return pa.record_batch(columns).to_struct_array()

    return distinct_sets.withColumn("lists", build_prefix("values")).select(
        "id", "size", "sketch", "lists.*"
    )


def _find_candidate_edges(
    prefixes: DataFrame, method: MinHash, capacity: int
) -> DataFrame:
    """Return edges that connect all document pairs with at least ``min_collisions`` collisions."""

    def has_min_collisions(pivot: Column) -> Column:
        mismatches = lit(0)
        for i in range(method.coordinates // VALUES_PER_LONG):
            diff_bits = col("sketch")[i].bitwiseXOR(pivot.sketch[i])
            for shift in (2, 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            mismatches += bit_count(diff_bits.bitwiseAND(LOW_BITS_MASK))
        return mismatches <= method.coordinates - method.min_collisions

    def explode_postings(keys: Column) -> DataFrame:
        list_key = col("ranked").bitwiseAND(2**LIST_BITS - 1)
        return prefixes.withColumn("ranked", explode(keys)).withColumn(
            "group", list_key
        )

    postings = explode_postings(col("prefix"))
    skew_candidates = explode_postings(
        F.filter("prefix", lambda key: shiftright(key, LIST_BITS) > capacity)
    )
    return _find_edges_in_groups(
        postings,
        skew_candidates,
        ["size", "sketch"],
        lit(1),
        capacity,
        has_min_collisions,
        method.merge_lists,
    )


def _verify_candidate_edges(
    texts: DataFrame,
    prefixes: DataFrame,
    groups: DataFrame,
    method: MinHash,
    capacity: int,
) -> DataFrame:
    """Return edges that connect all candidate pairs meeting the exact Jaccard threshold."""
    numerator, denominator = method.ratio

    def is_similar(pivot: Column) -> Column:
        overlap = size(array_intersect("shingles", pivot.shingles)).cast("long")
        return denominator * overlap >= numerator * (col("size") + pivot.size - overlap)

    weight = least(ceil(col("size") / SHINGLES_PER_DOCUMENT), lit(capacity))
    with_roots = groups.union(groups.select("root", "root").distinct()).toDF(
        "id", "group"
    )
    candidates = with_roots.join(prefixes.drop("prefix"), "id")
    skew_flags = candidates.groupBy("group").agg(
        (F.sum(weight) > capacity).alias("crowded")
    )
    candidate_lookup = broadcast_if_small(
        candidates.join(broadcast_if_small(skew_flags), "group")
    )

    shingle_udf = arrow_udf(lambda batch: method.shingle_sets(batch), "array<long>")
    members = materialize(
        texts.join(candidate_lookup, "id")
        .withColumn("shingles", shingle_udf("text"))
        .withColumn("size", size("shingles"))
        .drop("text"),
        "candidate-sets",
    ).filter("size > 0")
    payload_cols = ["size", "sketch", "shingles"]
    return _find_edges_in_groups(
        members,
        members.filter("crowded"),
        payload_cols,
        weight,
        capacity,
        is_similar,
        method.confirm,
    )


def _find_edges_in_groups(
    members: DataFrame,
    skew_candidates: DataFrame,
    payload_cols: list[str],
    weight: Column,
    capacity: int,
    matches_pivot: Callable[[Column], Column],
    kernel: Callable,
) -> DataFrame:
    """Run ``kernel`` on each group, comparing oversized groups with a pivot and then tiling them.

    Only groups in ``skew_candidates`` are checked against ``capacity``; the rest are known to fit.
    """
    skewed = skew_candidates.select("group", "id", "typicality", *payload_cols)
    pivot = max_by(struct("id", *payload_cols), struct("typicality", "id"))
    group_stats = skewed.groupBy("group").agg(
        F.sum(weight).alias("load"), pivot.alias("pivot")
    )
    pivots = materialize(group_stats.filter(col("load") > capacity), "pivots")
    unsplit = members.select(col("group").alias("tile"), "id", *payload_cols)
    if pivots.isEmpty():
        return map_tiles(unsplit, kernel, EDGE_SCHEMA, "size")

    unsplit = unsplit.join(
        broadcast_if_small(pivots.select("group").toDF("tile")), "tile", "anti"
    )
    root = when(matches_pivot(col("pivot")), col("pivot.id"))
    compared = materialize(
        skewed.join(pivots, "group").select(
            "group", "id", root.alias("root"), *payload_cols
        ),
        "pivoted",
    )
    is_matched = col("root").isNotNull()
    tiled = unsplit.union(
        assign_tiles(compared, weight, capacity, is_matched).select(unsplit.columns)
    )
    pivot_edges = compared.filter(is_matched).select("id", "root")
    return map_tiles(tiled, kernel, EDGE_SCHEMA, "size").union(pivot_edges)
