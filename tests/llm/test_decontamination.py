"""Test winnowing-based decontamination against a brute-force lookup of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cyclespark.llm.decontamination import find_contamination
from cyclespark.session import configured
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    split_alphanumeric_words,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def brute_force_contamination(rows, items, window_words):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        size = min(len(words), window_words)
        for start in range(len(words) - size + 1 if size else 0):
            item_ids_by_window[tuple(words[start : start + size])].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            split_alphanumeric_words(text),
            set(),
            set(),
        )
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if (window := tuple(words[start : start + size])) in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window]
        starts = [
            pos for pos in sorted(matched_positions) if pos - 1 not in matched_positions
        ]
        ends = [
            pos + 1
            for pos in sorted(matched_positions)
            if pos + 1 not in matched_positions
        ]
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(
    "window_words, broadcast_bytes", [(10, "10m"), (13, "-1"), (3, "10m")]
)
def test_matches_brute_force_on_texts_with_many_hash_ties(
    spark, window_words, broadcast_bytes
):
    rng = random.Random(4)

    def generate_words(alphabet, n_words):
        return " ".join(rng.choices(alphabet, k=n_words))

    items = [(n, generate_words("aab", rng.randrange(10, 16))) for n in range(25)]
    items += [(30 + n, generate_words("bcd", n)) for n in range(2, 10)]
    items += [
        (40, "É!"),
        (41, "a " * 12),
        (41, "d " * 9),
        (None, "c c c c"),
        (42, None),
        (43, "?"),
    ]
    items += [
        (44, " ".join(split_alphanumeric_words(generate_text("long", 60_000))[-14:]))
    ]
    rows = [
        (n, generate_words(rng.choice(["aAb", "bcd", "abÉé"]), rng.randrange(60)))
        for n in range(400)
    ]
    rows += [
        *make_edge_case_rows(400),
        (500, "a " * 3_000),
        (500, "a " * 3_000),
        (None, "b, " + items[0][1]),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result_df = find_contamination(
            documents(spark, rows), benchmark(spark, items), window_words
        )
        assert_same_rows(
            result_df, list(brute_force_contamination(rows, items, window_words))
        )


def test_ignores_overlap_shorter_than_window(spark):
    words = split_alphanumeric_words(generate_text("item", 30))
    rows = [(n, f"before {' '.join(words[7 : 7 + n])} after") for n in (9, 10)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(5, " ".join(words))])
    )
    assert_same_rows(result_df, [(9, 11, 0, [], []), (10, 12, 10, [(1, 11)], [5])])


def test_handles_empty_inputs(spark):
    assert_same_rows(
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])), []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(result_df, [(1, 2, 0, [], [])])
