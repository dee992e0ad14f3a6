"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cyclespark.llm.embedding_dedup import find_similar_vectors
from cyclespark.llm.quantiser import (
    SKETCH_BITS,
    fit_quantiser,
    learn_rotation,
    l2_normalize,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    find_connected_components,
    assert_same_rows,
)


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def make_vectors_at_similarity(vectors, similarities, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return (
        similarities[:, None] * vectors
        + np.sqrt(1 - similarities**2)[:, None] * orthogonal
    )


def compute_adjacency_matrix(vectors):
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    return (similarities >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("dimension, shift", [(64, 0.0), (300, 0.8)])
def test_recall_of_pairs_just_above_threshold(spark, dimension, shift):
    rng = np.random.default_rng(7)
    originals = l2_normalize(rng.standard_normal((1_500, dimension)) + shift)
    near_duplicates = make_vectors_at_similarity(
        originals, rng.uniform(0.895, 0.91, len(originals)), rng
    )
    vectors = np.vstack([originals, near_duplicates]).astype(np.float32)
    result_df = find_similar_vectors(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), sample_size=1_000
    )
    actual_degrees = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    )
    expected_degrees = compute_adjacency_matrix(vectors).sum(axis=1)
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.95 * expected_degrees.sum() > 1_000


@pytest.mark.parametrize("sample_size", [4, 4_096], ids=["in_tiles", "as_a_clique"])
def test_link_counts_are_exact_for_skewed_clusters(spark, sample_size):
    rng = np.random.default_rng(8)
    base_vectors = l2_normalize(rng.standard_normal((300, 32)))
    near_duplicates = make_vectors_at_similarity(
        base_vectors[[0] * 250], np.array([0.96, *[0.995] * 249]), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            base_vectors[[0] * 100],
            3 * base_vectors[[1] * 5],
        ]
    ).astype(np.float32)
    vectors = rng.permutation(vectors)
    adjacency = compute_adjacency_matrix(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = find_similar_vectors(
        embeddings_df, sample_size=sample_size, block_vectors=40
    )
    assert_same_rows(
        result_df,
        [(n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in roots],
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (20, [1.0]),
        (21, [1.0, 2.0, 0.0]),
    ]
    rows += [
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
        (23, [1e30, 2e30]),
        (24, [1e-30, 2e-30]),
    ]
    rows += [(25, [-1.0, -2.0]), (26, [2.0, 4.0, 0.1])]
    singleton_rows = [(n, 0, n, True) for n in [*range(12), None, 20, 25]]
    clustered_rows = [(n, 3, 22, n == 22) for n in (22, 22, 23, 24)] + [
        (21, 1, 21, True),
        (26, 1, 21, False),
    ]
    assert_same_rows(
        find_similar_vectors(make_embeddings_df(spark, rows)),
        singleton_rows + clustered_rows,
    )
    assert find_similar_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(9)
    points = rng.standard_normal((2_000, 16)) * np.geomspace(3, 0.3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )

    sample = l2_normalize(points + 2)
    bit_means = (
        fit_quantiser(sample, 10**6, 0.9, 0.98).bits(sample, SKETCH_BITS).mean(axis=0)
    )
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6
