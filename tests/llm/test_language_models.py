"""Test the context-tree weighting and unigram models against naive reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from cyclespark.llm import keyed_sums
from cyclespark.llm.context_tree import compute_code_lengths
from cyclespark.llm.unigram import unigram_scores
from tests.llm.corpus import (
    split_on_whitespace,
    documents,
    make_edge_case_rows,
    generate_text,
)


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, context, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


def weighted_probability(seen):
    """Return a node's weighted probability from its observed (remaining context, bit) pairs."""
    kt_estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in seen:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_estimate
    return (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2


def compute_code_length(text, training_texts, depth):
    """Return the code length in bits, using each bit's probability given the training texts."""
    trees = defaultdict(list)
    for training_text in training_texts:
        for prefix, context, bit in get_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    return -sum(
        math.log2(
            weighted_probability([*trees[prefix], (context, bit)])
            / weighted_probability(trees[prefix])
        )
        for prefix, context, bit in get_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_code_lengths_match_reference_implementation(spark, depth):
    training_texts = [
        "abracadabra abracadabra",
        "Cadabra é",
        "",
        "aaaaaaaa",
        "aaaaaaaa",
    ]
    texts = [*training_texts, "abra cadabré", "😀\x00", None]
    scored_df = compute_code_lengths(
        documents(spark, enumerate(texts)), col("doc_id") < 5, depth
    )
    actual = [row.code_bits for row in scored_df.orderBy("document").collect()]
    assert actual == pytest.approx(
        [compute_code_length(text, training_texts, depth) for text in texts]
    )


def test_held_out_text_compresses_better_than_reversed_text(spark):
    rows = [(n, generate_text(n, 200)) for n in range(100)]
    rows += [(-1, generate_text("new", 200)), (-2, generate_text("new", 200)[::-1])]
    scored_df = compute_code_lengths(documents(spark, rows), col("doc_id") >= 0)
    bits_per_byte = dict(scored_df.select("document.doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 2.2 and bits_per_byte[-2] > 8


def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(spark, monkeypatch):
    docs_df = documents(
        spark, [(n, generate_text(n, 50)) for n in range(50)] + make_edge_case_rows(50)
    )

    def collect_scores(**kwargs):
        scored_df = compute_code_lengths(docs_df, col("doc_id") % 2 == 0, **kwargs)
        return [row.code_bits for row in scored_df.orderBy("document").collect()]

    broadcast_scores = collect_scores()
    assert len(broadcast_scores) == docs_df.count() and all(
        bits > 0 for bits in broadcast_scores
    )
    monkeypatch.setattr(keyed_sums, "KEYS_PER_TASK", 500)
    assert collect_scores(max_broadcast_keys=1_000) == pytest.approx(broadcast_scores)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = compute_code_lengths(
        documents(spark, [(1, "abc"), (2, None)]), lit(None)
    )
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])
    empty_df = documents(spark, [])
    assert compute_code_lengths(empty_df, lit(True)).isEmpty()
    assert unigram_scores(empty_df, lit(True)).isEmpty()


@pytest.mark.parametrize("max_broadcast_keys", [10**6, 0])
def test_unigram_scores(spark, max_broadcast_keys):
    rows = [(n, generate_text(n, 80)) for n in range(20)] + make_edge_case_rows(20)
    training_rows = rows[:12] + rows[20:22]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    is_training = col("doc_id").isin(list(dict(training_rows)))
    scored_rows = unigram_scores(
        documents(spark, rows), is_training, max_broadcast_keys
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        token_counts = [
            counts[token]
            for token in [*split_on_whitespace(dict(rows)[row.document.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.unigram_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )
