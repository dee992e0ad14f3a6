"""Held-out accuracy tests for the toxicity and quality classifiers. All text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when, xxhash64

from cyclespark.llm.label_model import UNKNOWN_LABEL, fit_label_model
from cyclespark.llm.linear import fit_logistic, margins, sigmoid
from cyclespark.llm.quality import score_quality
from cyclespark.llm.sampling import sample_by_hash
from cyclespark.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def generate_abusive_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 150).split() + rng.choices(insults, k=4)
    return " ".join(rng.sample(words, len(words)))


def generate_low_quality_text(seed):
    words = generate_text(seed, 40 + seed % 200).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 60)][
        seed % 3
    ]


def labels(spark, label_col, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")
    )


def get_flagged_ids(model, docs_df):
    return {row.doc_id for row in docs_df.filter(model.score("text") >= 0.5).collect()}


def test_label_model_estimates_accuracies_and_detects_correlated_labelling_functions():
    rng = np.random.default_rng(12)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.4], [0.01, 0.02, 0.01, 0.01, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01)
    votes = np.column_stack([votes, correlated_votes]).astype(np.uint8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(patterns), UNKNOWN_LABEL), counts)

    assert model.balance == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        (true_labels @ votes.astype(int)) / votes.sum(axis=0), abs=0.04
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    correlated_pair_votes = np.array([[0, 0, 0, 0, 1, 1]])
    assert model.posterior(correlated_pair_votes, np.array([UNKNOWN_LABEL])) < 0.2


def test_toxicity_learns_out_of_lexicon_words_from_labels(spark):
    insults = [f"zorg{suffix}" for suffix in ("a", "el", "ix", "ÜB")]
    rows = [
        (
            n,
            (
                generate_abusive_text(n, insults)
                if n % 8 == 0
                else generate_text(n, 20 + n)
            ),
        )
        for n in range(600)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(600))
    model = fit_toxicity(
        docs_df.filter("doc_id < 400"),
        labels(spark, "toxic", label_rows),
        max_examples=150,
    )
    assert get_flagged_ids(model, docs_df) == set(range(0, 600, 8))
    scores = [row[0] for row in docs_df.select(model.score("text")).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicons(spark):
    rows = [
        (n, generate_abusive_text(n, ["zorga"]) if n % 8 == 0 else generate_text(n, 60))
        for n in range(160)
    ]
    rows += [
        (8 * n, f"{rows[0][1]} bystander {generate_text(n, 1)}") for n in range(20, 80)
    ]
    labels_df = labels(spark, "toxic", [(n, int(n % 8 == 0)) for n, _ in rows])
    lexicons = fit_toxicity(documents(spark, rows), labels_df).panel.lexicons
    mined_words = {word for lexicon in lexicons for word in lexicon.words}
    assert "zorga" in mined_words and "bystander" not in mined_words


def test_sample_by_hash_returns_rows_with_smallest_hashes(spark):
    df = spark.range(50_000)
    hash_col = xxhash64("id")
    assert sample_by_hash(df, hash_col, 300, 50_000).collect() == df.orderBy(
        hash_col
    ).take(300)


def test_toxicity_without_labels_generalises_beyond_labelling_functions(spark):
    insults = ["idiot", "Pathetic,", "SCUM!"]
    rows = [
        (
            n,
            (
                generate_abusive_text(n, insults) + " blarf blarf"
                if n % 6 == 0
                else generate_text(n, 150)
            ),
        )
        for n in range(300)
    ]
    model = fit_toxicity(documents(spark, rows + make_edge_case_rows(300)))
    assert get_flagged_ids(model, documents(spark, rows)) == set(range(0, 300, 6))
    held_out_df = documents(
        spark,
        [
            (1, generate_text("x", 100)),
            (2, generate_text("x", 100) + " blarf blarf blarf"),
        ],
    )
    clean_row, toxic_row = (
        held_out_df.orderBy("doc_id").select(model.score("text")).collect()
    )
    assert toxic_row[0] > 3 * clean_row[0]


def test_toxicity_falls_back_to_default_labelling_functions_without_training_data(
    spark,
):
    model = fit_toxicity(documents(spark, []), labels(spark, "toxic", []))
    texts = ["You are such an idiot.", "Oh, SHUT UP now.", "Have a nice day.", None]
    assert get_flagged_ids(model, documents(spark, enumerate(texts))) == {0, 1}


def test_quality_accuracy_on_unlabelled_documents(spark):
    rows = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 5 == 0
                else generate_text(n, 5 + n % 300)
            ),
        )
        for n in range(900)
    ]
    label_rows = [(n, int(n % 5 > 0)) for n in range(90)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (9_999, 0),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(900))
    scored_rows = score_quality(
        docs_df, labels(spark, "quality", label_rows), max_labelled=80
    ).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    kept_by_id = {row.doc_id: row.kept for row in scored_rows}
    assert sum(kept_by_id[n] == (n % 5 > 0) for n in range(90, 900)) >= 0.99 * 810
    assert not any(kept_by_id[n] for n in (900, 901, 902))


def test_co_training_learns_metadata_score_for_unlabelled_source(spark):
    rows = [
        (n, generate_text(n, 150).upper() if n % 4 == 0 else generate_text(n, 150))
        for n in range(1_000)
    ]
    source_col = when(col("doc_id") < 100, "known").when(col("doc_id") % 4 == 0, "loud")
    docs_df = documents(spark, rows).withColumn("source", source_col.otherwise("calm"))
    labels_df = labels(spark, "quality", [(n, int(n % 4 > 0)) for n in range(100)])

    def score_uppercase_source(rounds):
        scored_df = score_quality(docs_df, labels_df, rounds=rounds).filter(
            "doc_id >= 100 AND doc_id % 4 = 0"
        )
        return scored_df.agg(avg("metadata_score")).first()[0]

    assert score_uppercase_source(3) < 0.5 < score_uppercase_source(0)


def test_quality_handles_insufficient_training_data(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c"), (3, None)])
    scored_df = score_quality(
        docs_df, labels(spark, "quality", [(1, 0)]), categories=()
    )
    assert dict(scored_df.select("doc_id", "kept").collect()) == {
        1: True,
        2: True,
        3: False,
    }
    assert score_quality(documents(spark, []), labels(spark, "quality", [])).isEmpty()


def test_logistic_regression_converges():
    rng = np.random.default_rng(13)
    features = rng.standard_normal((300, 5))
    targets = rng.random(300)
    weights = rng.random(300)
    prior = rng.standard_normal(6)
    model = fit_logistic(features, targets, weights, 2.0, prior)
    residuals = weights * (sigmoid(margins(features, model)) - targets)
    gradient = np.append(residuals @ features, residuals.sum()) + 2.0 * (model - prior)
    assert np.abs(gradient).max() < 0.1
