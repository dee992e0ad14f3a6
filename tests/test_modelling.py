"""Unit tests for labels, folds, model fitting, metrics and feature selection on small datasets."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from cyclespark import schemas
from cyclespark.modelling import (
    collinearity,
    evaluation,
    feature_choice,
    folds,
    inputs,
    labels,
    logistic,
    metrics,
    pooled,
    solvers,
)
from cyclespark.plans import features
from cyclespark.settings import DEFAULT_SETTINGS, Settings
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    day,
    month_starts,
    make_monthly_rows,
    observations,
    collect_sorted_rows,
)


def make_model_input(spark, targets_by_economy):
    """Build model input where the credit spread rises with the target and other features carry no signal."""
    rng = np.random.default_rng(5)
    rows = []
    for economy, targets in targets_by_economy.items():
        for obs_date, target in zip(month_starts("2000-01", len(targets)), targets):
            credit, activity, claims = (
                rng.normal([2 * target, 0, 9], 1).round(2).tolist()
            )
            rows.append(
                (economy, obs_date, credit, activity, claims, 0, 1.0, 3.0, target)
            )
    return spark.createDataFrame(rows, inputs.input_schema(DEFAULT_SETTINGS))


def test_target_is_null_for_incomplete_horizon_even_if_triggered(spark):
    df = observations(
        spark, make_monthly_rows("TRIGGER", "2020-01", [0, 0.4999, 0, 0.5, 0, 0, 0.7])
    )
    targets_df = labels.forward_targets(df, Settings(horizon=2, horizons=(2,))).orderBy(
        "obs_date"
    )
    assert [row.target_h2 for row in targets_df.collect()] == [
        0,
        1,
        1,
        0,
        1,
        None,
        None,
    ]
    assert [row.partial_h2 for row in targets_df.collect()] == [0, 1, 1, 0, 1, 1, None]


def test_remainder_rows_go_to_first_training_fold(spark):
    histories_df = folds.collect_histories(
        make_model_input(spark, {1: [0, 1] * 7, 2: [0] * 5}), []
    )
    report_df = folds.describe_splits(
        folds.walk_forward_splits(histories_df, 5, gaps=(0, 5)), ["economy_id", "gap"]
    )
    assert collect_sorted_rows(
        report_df, "economy_id", "gap", "train_rows", "test_rows"
    ) == [
        *[(1, 0, size, 2) for size in (4, 6, 8, 10, 12)],
        *[(1, 5, size, 2) for size in (0, 1, 3, 5, 7)],
    ]


def test_metrics_handle_tied_scores(spark):
    probabilities = np.array([0.9, 0.8, 0.7, 0.7, 0.2, 0.1])
    targets = [1, 0, 1, 0, 1, 0]
    log_odds = np.log(probabilities / (1 - probabilities)).tolist()
    scored_df = spark.createDataFrame(
        zip([1] * 6, log_odds, targets), "key int, score double, target int"
    )
    assert_rows_equal(
        metrics.evaluate(scored_df, ["key"]),
        [(1, 6, 3, 0.7, 11 / 18, 1.88 / 6, 1 / 2, 2 / 3)],
    )
    assert_rows_equal(
        metrics.compute_ranking_metrics(scored_df, ["key"]),
        [(1, 6, 3, 0.7, 0.5, 11 / 18)],
    )


SCALED_INTEGER_STRATEGY = st.one_of(st.integers(-3, 3), st.integers(-(10**14), 10**14))
MONTHS_STRATEGY = st.lists(
    st.tuples(SCALED_INTEGER_STRATEGY, SCALED_INTEGER_STRATEGY, st.booleans()),
    min_size=2,
    max_size=60,
)


@given(st.lists(MONTHS_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, derandomize=True, database=None)
def test_padded_batch_fit_matches_individual_fits(histories):
    flat = np.array(
        [month for months in histories for month in months], dtype=np.int64
    ).T
    lengths = np.array([len(months) for months in histories])
    indices, mask = solvers.build_padded_indices(np.cumsum(lengths) - lengths, lengths)
    fitted = solvers.fit(flat[:2, indices].swapaxes(0, 1), flat[2, indices] == 1, mask)
    precisions = solvers.average_precision(
        flat[0, indices], flat[2, indices] == 1, mask
    )
    for index, months in enumerate(histories):
        first_a, first_b, _ = months[0]
        shifted_rows = [
            {"a": a - first_a, "b": b - first_b, "target": int(y)} for a, b, y in months
        ]
        reference_model = brute_force.fit(shifted_rows, ["a", "b"])
        expected = (
            [reference_model.intercept, *reference_model.coefficients]
            if reference_model
            else [np.nan] * 3
        )
        actual = [fitted["intercept"][index], *fitted["coefficient"][index]]
        assert actual == pytest.approx(expected, abs=1e-9, nan_ok=True)
        scored = [(a, int(y)) for a, _, y in months]
        assert precisions[index] == pytest.approx(brute_force.average_precision(scored))


def test_equal_class_means_give_zero_coefficient_and_unit_difference_sets_direction():
    offset = 99_999_999_999_000
    scaled_values = offset + np.array([[[1, 2, 3, 2, 2]], [[1, 2, 3, 2, 1]]])
    is_positive = np.array([[False, False, False, True, True]] * 2)
    fitted = solvers.fit(scaled_values, is_positive, np.ones_like(is_positive))
    assert fitted["direction"].ravel().tolist() == [0, -1]
    assert (fitted["intercept"][0], fitted["coefficient"][0, 0]) == (0, 0)


def test_fit_converges_with_single_positive_outlier():
    scaled_values = np.r_[np.arange(2000) % 7, 10**13][None, None, :]
    is_positive = scaled_values[:, 0] > 7
    fitted = solvers.fit(scaled_values, is_positive, np.ones_like(is_positive))
    months = [
        {"x": int(x), "target": int(y)}
        for x, y in zip(scaled_values.ravel(), is_positive.ravel())
    ]
    assert fitted["coefficient"][0] == pytest.approx(
        brute_force.fit(months, ["x"]).coefficients
    )


def test_solvers_unpickle_without_importing_package(tmp_path):
    load_script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    command = [
        sys.executable,
        "-c",
        f"{load_script}; assert 'cyclespark' not in sys.modules",
    ]
    subprocess.run(command, input=cloudpickle.dumps(solvers), cwd=tmp_path, check=True)


def test_holdout_rows_do_not_leak_into_training(spark):
    df = make_model_input(spark, {1: [0, 0, 1] * 8})
    is_holdout = col("obs_date") >= "2001-09-01"
    perturbed_df = df.withColumn(
        "credit", when(is_holdout, 1e6).otherwise(col("credit"))
    )
    assert collect_sorted_rows(logistic.train(perturbed_df)) == collect_sorted_rows(
        logistic.train(df)
    )


def test_vif_of_two_correlated_features(spark):
    rows = [(1, 1, 1), (1, 2, 3), (1, 3, 2), (1, 4, 4)]
    df = spark.createDataFrame(rows, "economy_id long, a int, b int")
    vif_df = collinearity.compute_variance_inflation(df, {"both": ["A", "B"]})
    # The correlation is 0.8, so VIF = 1 / (1 - 0.8**2) = 25 / 9.
    assert collect_sorted_rows(vif_df, "feature", "vif")[:2] == [
        ("A", 25 / 9),
        ("B", 25 / 9),
    ]


def test_pooled_model_scores_economies_without_their_own_model(spark):
    df = make_model_input(spark, {1: [0] * 12, 2: [1] * 7, 3: [0, 1] * 20, 4: [0, 1]})
    assert collect_sorted_rows(logistic.train(df).select("economy_id").distinct()) == [
        (3,)
    ]
    scored_df = logistic.predict(df, pooled.train(df).models)
    assert collect_sorted_rows(scored_df.groupBy("economy_id").count()) == [
        (1, 12),
        (2, 7),
        (3, 40),
    ]


def test_pooled_training_returns_no_model_for_single_class(spark):
    result = pooled.train(make_model_input(spark, {1: [0] * 10 + [1, 1]}))
    assert result.models.isEmpty() and result.summary.isEmpty()


def test_pooled_training_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(pooled, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        pooled.train(make_model_input(spark, {1: [0] * 20 + [1, 0] * 10}))


def test_rejects_feature_exceeding_warehouse_decimal_scale(spark):
    df = make_model_input(spark, {1: [0, 1] * 10}).withColumn(
        "credit", col("target") * 1e-5
    )
    for result_df in (
        logistic.train(df),
        collinearity.eliminate_collinear(df, ["CREDIT"]),
    ):
        with pytest.raises(PySparkException, match="more than 4 decimal places"):
            result_df.collect()


def test_classifies_recessions_as_warned_missed_or_not_scored(spark):
    starts_df = spark.createDataFrame(
        [(economy, day("2020-06-01")) for economy in (1, 2, 3)],
        "economy_id long, event_date date",
    )
    scored = [(1, "2020-02-29", 0.5), (1, "2020-03-31", 0.6), (1, "2020-05-31", 0.9)]
    scored += [(2, "2020-05-31", 0.4), (2, "2020-06-30", 0.9), (3, "2019-11-30", 0.9)]
    probabilities_df = spark.createDataFrame(
        [
            (economy, day(obs_date), probability)
            for economy, obs_date, probability in scored
        ],
        "economy_id long, obs_date date, predicted_probability double",
    )
    assert collect_sorted_rows(
        evaluation.evaluate_recession_warnings(probabilities_df, starts_df, 6).drop(
            "event_date"
        )
    ) == [
        (1, "warned", 3, 0.9, day("2020-03-31"), 3),
        (2, "missed", 1, 0.4, None, None),
        (3, "not_scored", 0, None, None, None),
    ]


def run_feature_selection(spark, scores_by_horizon, **options):
    baseline_by_horizon = {3: 0.1, 6: 0.2, 12: 0.4}
    screening_df = spark.createDataFrame(
        [
            (1, code, horizon, mean_pr_auc, min_pr_auc, baseline_by_horizon[horizon])
            for horizon, scores in scores_by_horizon.items()
            for code, score in scores.items()
            for mean_pr_auc, min_pr_auc in [
                score if isinstance(score, tuple) else (score, score)
            ]
        ],
        """economy_id long, indicator_code string, horizon int, mean_pr_auc double,
        min_pr_auc double, chance double""",
    )
    groups_df = spark.createDataFrame(
        [("CREDIT", "credit"), ("FINCOND", "credit"), ("CLAIMS", "labor")],
        schemas.INDICATOR_GROUPS_SCHEMA,
    )
    selected_df = feature_choice.select_features(screening_df, groups_df, **options)
    return collect_sorted_rows(
        selected_df, "horizon", "feature_rank", "indicator_code", "chosen_as"
    )


def test_selects_weak_feature_if_only_candidate_in_sector(spark):
    scores = {
        "CREDIT": 0.9,
        "FINCOND": 0.8,
        "MOOD": 0.7,
        "ACTIVITY": 0.3,
        "CLAIMS": None,
    }
    assert run_feature_selection(spark, {6: scores}, size=3) == [
        (6, 1, "CREDIT", "sector"),
        (6, 2, "FINCOND", "leader"),
        (6, 3, "ACTIVITY", "sector"),
    ]


def test_ranks_stable_feature_first_and_excludes_features_at_baseline(spark):
    scores = {"ERRATIC": (0.65, 0.1), "STEADY": (0.6, 0.5), "MOOD": 0.2}
    assert run_feature_selection(spark, {6: scores}) == [
        (6, 1, "STEADY", "leader"),
        (6, 2, "ERRATIC", "leader"),
    ]


def test_selects_longest_horizon_meeting_skill_threshold(spark):
    scores = {3: {"CREDIT": 0.64}, 6: {"CREDIT": 0.62}, 12: {"CREDIT": 0.66}}
    assert run_feature_selection(spark, scores) == [(6, 1, "CREDIT", "sector")]
    assert run_feature_selection(spark, scores, skill_kept=1.0) == [
        (3, 1, "CREDIT", "sector")
    ]


def test_selects_one_horizon_and_best_feature_per_sector_for_each_economy(
    spark, sample_dir
):
    expected = [
        (economy, horizon, rank, code)
        for economy, months in brute_force.load_wide_panel(sample_dir).items()
        for horizon, codes in [
            brute_force.choose_horizon_and_features(
                months, brute_force.load_sectors(sample_dir)
            )
        ]
        for rank, code in enumerate(codes, 1)
    ]
    selected_df = features.choose_feature_set(spark, sample_dir)
    assert_rows_equal(
        selected_df.select("economy_id", "horizon", "feature_rank", "indicator_code"),
        expected,
    )
