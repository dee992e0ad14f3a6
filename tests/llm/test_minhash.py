"""Test MinHash near-duplicate detection and its helpers against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, create_map, floor, greatest, lit

from cyclespark.llm.components import EDGE_SCHEMA, connected_components
from cyclespark.llm.minhash import drop_near_duplicates, find_near_duplicates
from cyclespark.llm.signatures import MinHash
from cyclespark.llm.tiles import assign_tiles
from tests.llm.corpus import (
    VOCABULARY,
    split_on_whitespace,
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)


def shingles(text, size):
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    eligible_ids = [
        doc_id
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(eligible_ids, 2)
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build loose and tight clusters, a chain, a shared passage, duplicates and small-vocabulary texts."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(rng, generate_text("loose", 100), rng.randrange(9))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, generate_text(n % 60, 90), rng.randrange(4))
        for n in range(150)
    ]
    texts += [
        apply_random_edits(rng, generate_text("wide", 3_000), 30 * n) for n in range(8)
    ]
    texts += [" ".join(VOCABULARY[n : n + 50]) for n in range(0, 200, 5)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'own {n}', n // 2)}"
        for n in range(80)
    ]
    texts += [" ".join(rng.choices("aAbc", k=rng.randrange(1, 12))) for _ in range(120)]
    texts += [generate_text("copied", 40)] * 150
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        *make_edge_case_rows(1_000),
        (2_000, ""),
        (2_001, None),
    ]


@pytest.mark.parametrize("size, block_documents", [(2, 512), (2, 12), (5, 20)])
def test_clusters_match_brute_force(spark, size, block_documents):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(size), block_documents
    )
    assert_same_rows(result_df, brute_force_clusters(rows, size))


def test_similarity_threshold_is_inclusive(spark):
    rows = []
    for pair in range(60):
        words = [f"w{pair}x{n}" for n in range(101)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 81 - pair % 2])),
        ]
    dropped_df = find_near_duplicates(documents(spark, rows), MinHash(2)).filter(
        "NOT kept"
    )
    assert_same_rows(
        dropped_df.select("doc_id"), [(doc_id,) for doc_id in range(1, 120, 4)]
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(2,), (4,), (5,), (None,)])
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_cluster_when_ids_are_not_unique(spark):
    first = generate_text("first", 90)
    second = generate_text("second", 40)
    third = generate_text("third", 40)
    rows = [(1, first), (5, first), (5, second), (5, None), (9, second)]
    rows += [(7, third + "\n"), (7, third), (7, third + " ")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumn("row", create_map())
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, first), (5, second), (7, third)]
    )


def test_connected_components_across_partitions(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(-1_000, 1_000), 900)
    edges = [*pairwise(nodes[:200]), *((nodes[200], node) for node in nodes[200:500])]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(180)]
    result_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA).repartition(8), 40
    )
    assert_same_rows(
        result_df,
        [
            pair
            for pair in find_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_tiles_are_bounded_and_cover_each_required_pair_once(spark):
    members_df = spark.range(400).withColumn(
        "group", greatest(col("id") - 295, lit(0)) / 5
    )
    members_df = members_df.withColumn("group", floor("group"))
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, lit(1), 20, settled=col("id") < 200).collect():
        tiles[row.tile].append((row.id, row.side))
    pair_counts = Counter(
        (a, b)
        for tile in tiles.values()
        for (a, side), (b, other_side) in combinations(sorted(tile), 2)
        if side == 0 or side != other_side
    )
    group_by_id = dict(members_df.collect())
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if group_by_id[a] == group_by_id[b] and b >= 200
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) <= 70
