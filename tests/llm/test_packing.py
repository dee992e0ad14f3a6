"""Test that sequence packing round-trips token IDs and that plans stay close to lower bounds."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cyclespark.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from cyclespark.llm.packing_plan import plan_sequences, solve_lp_relaxation
from cyclespark.llm.tokens import CachingEncoder
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def count_coverage(plan, histogram_size):
    counts = np.zeros(histogram_size)
    for configuration, n_sequences in plan.items():
        assert (
            sum(length * count for length, count in configuration) < histogram_size
            and n_sequences > 0
        )
        for length, count in configuration:
            counts[length] += count * n_sequences
    return counts


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(10)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u1680.,!')#7é×語😀",
        "  ",
        "'s",
        "ab",
        "T",
    ]
    fragments.append("<|endoftext|>")
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = CachingEncoder(read_tokenizer_definition(name), 0)
    for warmup_batch in ([""], texts[:5_000], texts[3_000:9_000]):
        encoder.encode(pa.array(warmup_batch))
    ids, lengths = encoder.encode(pa.array(texts))
    expected_encodings = Tokenizer.from_str(
        read_tokenizer_definition(name)
    ).encode_batch(texts, add_special_tokens=False)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [[*encoding.ids, 0] for encoding in expected_encodings]


def test_documents_round_trip_through_packed_sequences(spark):
    capacity = 128
    rows = (
        [(n, generate_text(n, n % 90)) for n in range(300)]
        + make_edge_case_rows(300)
        + [(400, " a" * 255)]
    )
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), capacity=capacity), capacity
    )
    sequences = assemble_sequences(packed_df).collect()

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        end = 0
        for doc_id, piece, offset, length in sequence.pieces:
            assert offset == end
            end += length
            actual[doc_id, piece, tuple(ids[offset:end])] += 1
        assert end == len(ids) <= capacity

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    total_tokens = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected[doc_id, piece, tuple(ids[max(end - capacity, 0) : end])] += 1
        total_tokens += len(ids)
    assert actual == expected
    assert len(sequences) <= 1.005 * total_tokens / capacity + 1


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long"
    pieces_df = (
        with_conflicting_columns(spark.range(3))
        .drop("length")
        .selectExpr("*", "1 doc_id", "0 piece", "4 length")
    )
    pieces_by_sequence = defaultdict(list)
    for row in pack_pieces(pieces_df, 8).collect():
        pieces_by_sequence[row.sequence_id].append((row.offset, row.score))
    assert sorted(map(sorted, pieces_by_sequence.values())) == [
        [(0, "other")],
        [(0, "other"), (4, "other")],
    ]
    assert pack_pieces(tokenize_pieces(documents(spark, []))).isEmpty()
    for length in (0, 9, None):
        with pytest.raises(ValueError):
            pack_pieces(spark.createDataFrame([(1, 0, length)], schema), 8)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=30)
)
def test_plan_covers_length_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    assert (
        count_coverage(plan_sequences(histogram), len(histogram)) == histogram
    ).all()


def test_linear_program_outperforms_greedy_packing():
    lengths = np.random.default_rng(11).integers(100, 275, 20_000)
    histogram = np.bincount(lengths, minlength=513)
    fractional_plan = solve_lp_relaxation(histogram)
    assert count_coverage(fractional_plan, 513) == pytest.approx(histogram)
    # On these lengths, best-fit decreasing is about 5% above the lower bound (tokens / capacity).
    assert sum(fractional_plan.values()) < 1.01 * lengths.sum() / 512
    assert sum(plan_sequences(histogram).values()) < 1.015 * lengths.sum() / 512
