"""Find near-duplicate embeddings using iterative quantisation and multi-index Hamming tables.

1. Deduplicate identical vectors.
2. Learn rotations for balanced binary codes from a bounded sample (``quantiser``).
3. Index every vector in each hash table, keyed by that table's substring of its code. Postings
   carry a short sketch of the code instead of the vector.
4. In each bucket, retrieve the postings that have a neighbour within the Hamming radius.
5. Join only those candidates to their original vectors and rerank by exact cosine similarity.

A pair is counted only in the first table in which it collides. Tasks return counts and spanning
trees rather than pairs, and oversized buckets are split into tiles without losing any pairs.

A very large cluster of near-duplicates would still need pairwise comparison in every table, so
such clusters are detected in the sample. By the triangle inequality, all vectors within half the
threshold angle of a cluster centre match each other. Links within such a *clique* are therefore
counted without comparing its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from cyclespark.llm.arrays import to_lists, to_matrix
from cyclespark.llm.components import connected_components, find_component_roots
from cyclespark.llm.joins import broadcast_if_small, salted_left_join
from cyclespark.llm.quantiser import SKETCH_BITS, Quantiser, fit_quantiser, l2_normalize
from cyclespark.llm.sampling import sample_by_hash
from cyclespark.llm.tiles import assign_tiles, map_tiles, tile_bounds
from cyclespark.sources.folders import materialize

CANDIDATE_SCHEMA = "tile long, side int, table int, id long, clique int"
NO_CLIQUE = -1
# A cluster needs more sampled vectors than this for its size estimate to be meaningful.
MIN_SAMPLE_COUNT = 4
# Keeps floating-point error from rejecting parallel vectors or pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-15


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 4096,
    block_vectors: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    ``embeddings`` has ``vec_id`` and ``embedding``. Pairs are linked only if their cosine
    similarity is at least ``threshold``. ``recall`` is the target for pairs exactly at the
    threshold; more similar pairs have higher recall. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    for that id. The quantiser is fitted on at most ``sample_size`` vectors, but all are indexed.

    Null, empty and zero vectors, vectors with null or non-finite elements, and rows with a null id
    are never linked. Only vectors of the same dimension are compared. Duplicate rows are linked to
    each other, extra columns are ignored, and an empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    digest = struct(
        *[xxhash64(lit(seed), vector).alias(seed) for seed in ("high", "low")]
    )
    hashed_vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        digest.withField("usable", is_valid).alias("digest"),
        vector,
    )
    distinct_vectors = materialize(
        hashed_vectors.filter("digest.usable")
        .groupBy("digest")
        .agg(F.min("id"), count("*"), first(vector))
        .toDF("digest", "id", "copies", "embedding"),
        "distinct-vectors",
    )
    n_distinct = distinct_vectors.count()
    sample = _unit_vectors(
        sample_by_hash(distinct_vectors, col("digest.high"), sample_size, n_distinct)
    )
    quantiser = fit_quantiser(sample, n_distinct, threshold, recall)
    centres = _find_cluster_centres(
        sample, threshold, block_vectors * len(sample) / max(n_distinct, 1)
    )
    encode_udf = arrow_udf(
        lambda vectors: _encode(vectors, quantiser, centres, threshold),
        "substrings array<int>, sketch array<long>, clique int",
    )
    encoded = distinct_vectors.withColumns(
        {"length": size(vector), "code": encode_udf(vector)}
    )
    codes = materialize(encoded.select("id", "copies", "length", "code.*"), "codes")
    neighbours = _link_neighbours(
        codes, distinct_vectors, quantiser, threshold, block_vectors
    )
    edges = materialize(neighbours.union(_link_clique_members(codes)), "neighbours")

    links_by_digest = (
        distinct_vectors.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges), "id", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
            coalesce("root", "id").alias("root"),
        )
    )
    component_id = coalesce("root", "id")
    vector_digests = materialize(
        hashed_vectors.select("id", "digest"), "vector-digests"
    )
    return salted_left_join(
        vector_digests, links_by_digest, "digest", spread_by="id"
    ).select(
        col("id").alias("vec_id"),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _unit_vectors(sample: DataFrame) -> np.ndarray:
    """Collect a bounded sample and return its unit vectors of the most common dimension."""
    vectors = sample.select("embedding").toArrow()["embedding"]
    if not len(vectors):
        return np.ones((1, 2)) / np.sqrt(2)
    lengths = pc.list_value_length(vectors)
    dimension = pc.mode(lengths)[0]["mode"].as_py()
    return l2_normalize(
        to_matrix(vectors.filter(pc.equal(lengths, dimension)), dimension)
    )


def _find_cluster_centres(
    sample: np.ndarray, threshold: float, size_cutoff: float
) -> np.ndarray:
    """Return the centres of clusters with over ``size_cutoff`` sampled vectors, largest first."""
    centres = []
    blocks = np.array_split(sample, len(sample) // 256 + 1)
    adjacency = np.vstack([block @ sample.T >= threshold for block in blocks])
    sizes = adjacency.sum(axis=1)
    while sizes.max() > max(size_cutoff, MIN_SAMPLE_COUNT):
        members = np.flatnonzero(adjacency[sizes.argmax()])
        centres.append(sample[members].sum(axis=0))
        sizes -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return l2_normalize(np.reshape(centres, (-1, sample.shape[1])))


def _link_clique_members(codes: DataFrame) -> DataFrame:
    """Return each clique member's ``id``, clique ``root`` and count of ``links`` in the clique."""
    members = codes.filter(col("clique") != NO_CLIQUE)
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    link_count = col("size") - col("copies")
    return members.join(broadcast(cliques), "clique").select(
        "id", "root", link_count.alias("links")
    )


def _link_neighbours(
    codes: DataFrame,
    distinct_vectors: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    capacity: int,
) -> DataFrame:
    """Return ``id``, component ``root`` and count of ``links`` per tile and linked vector."""
    bucket = xxhash64("table", "substring", "length")
    postings = codes.select(
        "*", posexplode("substrings").alias("table", "substring")
    ).select(bucket.alias("group"), "table", "id", "sketch", "clique")
    clique_postings = postings.filter(col("clique") != NO_CLIQUE)
    largest_cliques = broadcast_if_small(
        clique_postings.groupBy("group").agg(F.min("clique").alias("largest"))
    )
    in_largest_clique = col("clique").eqNullSafe(col("largest"))
    tiled = assign_tiles(
        postings.join(largest_cliques, "group", "left"),
        lit(1),
        capacity,
        in_largest_clique,
    )
    candidates = map_tiles(
        tiled.drop("largest"),
        partial(_retrieve_candidates, radius=quantiser.radius),
        CANDIDATE_SCHEMA,
    )
    return map_tiles(
        candidates.join(distinct_vectors.select("id", "copies", "embedding"), "id"),
        partial(_rerank_candidates, quantiser=quantiser, threshold=threshold),
        "id long, root long, links long",
        "id",
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, l2_normalize(to_matrix(vectors.take(rows), length))


def _encode(
    vectors: pa.Array, quantiser: Quantiser, centres: np.ndarray, threshold: float
) -> pa.Array:
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
    cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
    substrings = np.zeros((len(vectors), quantiser.tables), np.int32)
    sketches = np.zeros((len(vectors), SKETCH_BITS // 64), np.int64)
    for rows, unit_vectors in _group_by_dimension(vectors):
        substrings[rows] = quantiser.substrings(unit_vectors, quantiser.tables)
        sketches[rows] = quantiser.sketches(unit_vectors)
        if len(centres) and unit_vectors.shape[1] == centres.shape[1]:
            in_clique = unit_vectors @ centres.T >= half_angle_cosine
            cliques[rows] = np.where(
                in_clique.any(axis=1), in_clique.argmax(axis=1), NO_CLIQUE
            )
    columns = {
        "substrings": to_lists(substrings),
        "sketch": to_lists(sketches),
        "clique": cliques,
    }
    return pa.record_batch(columns).to_struct_array()


def _tile_pair_mask(sides: np.ndarray, cliques: np.ndarray) -> np.ndarray:
    """Return a mask of the ordered row pairs to compare in a tile, excluding same-clique pairs."""
    pair_mask = sides[:, None] != sides if sides[0] else ~np.eye(len(sides), dtype=bool)
    return pair_mask & ((cliques[:, None] != cliques) | (cliques == NO_CLIQUE))


def _retrieve_candidates(
    postings: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the postings whose sketch is within the Hamming radius of another in the same tile."""
    sketches = to_matrix(postings["sketch"], SKETCH_BITS // 64).T.astype(np.uint64, "C")
    sides = postings["side"].to_numpy()
    cliques = postings["clique"].to_numpy()
    is_candidate = np.zeros(len(postings), bool)
    for start, stop in pairwise(tile_bounds(postings)):
        distances = np.zeros([stop - start] * 2, np.uint16)
        for sketch_words in sketches[:, start:stop]:
            distances += np.bitwise_count(sketch_words[:, None] ^ sketch_words)
        pair_mask = _tile_pair_mask(sides[start:stop], cliques[start:stop])
        is_candidate[start:stop] = ((distances <= radius) & pair_mask).any(axis=1)
    yield postings.select(["tile", "side", "table", "id", "clique"]).filter(
        is_candidate
    )


def _rerank_candidates(
    candidates: pa.RecordBatch, quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link each tile's pairs by exact cosine, skipping those that collided in an earlier table."""
    ids, sides, tables, copies, cliques = (
        candidates[c].to_numpy() for c in ("id", "side", "table", "copies", "clique")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for start, stop in pairwise(tile_bounds(candidates)):
        for rows, unit_vectors in _group_by_dimension(
            candidates["embedding"][start:stop]
        ):
            rows = rows + start
            adjacency = unit_vectors @ unit_vectors.T >= threshold - ROUNDING_TOLERANCE
            adjacency &= _tile_pair_mask(sides[rows], cliques[rows])
            for bucket_keys in quantiser.substrings(unit_vectors, tables[start]).T:
                adjacency &= bucket_keys[:, None] != bucket_keys
            link_counts[rows] = adjacency @ copies[rows]
            roots[rows] = ids[
                rows[find_component_roots(len(rows), *np.nonzero(np.tril(adjacency)))]
            ]
    yield pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
