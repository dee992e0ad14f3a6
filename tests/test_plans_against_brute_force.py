"""Check queries with no SQL equivalent against a brute-force reference that fits one model at a time."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from cyclespark.plans import events_sql
from cyclespark.plans.catalog import QUERIES
from cyclespark.plans.shared_sql import (
    EPISODES_CTE,
    MERGED_OBSERVATIONS_CTE,
    STORED_OBSERVATIONS_CTE,
    TARGETS_CTE,
)
from tests import brute_force
from tests.brute_force import (
    FIVE_FEATURES,
    FOUR_FEATURES,
    SIX_FEATURES,
    average_precision,
    brier_score,
    roc_area,
    sigmoid,
)
from tests.helpers import assert_rows_equal, connect_duckdb
from tests.results import REFERENCE_SQL, computed_ahead

TOLERANCE = 1e-8


def load_panel_months(data_dir, observations_cte=STORED_OBSERVATIONS_CTE):
    """Load monthly panel rows with candidate features and all labels, grouped by economy."""
    feature_columns_sql = ", ".join(
        f"max(value) FILTER (indicator_code = '{code}') AS {code.lower()}"
        for code in (*FOUR_FEATURES, "PAYROLL")
    )
    return brute_force.query_by_economy(
        data_dir,
        f"""
        WITH {observations_cte}, {TARGETS_CTE}
        SELECT
            economy_id, obs_date, target_h3, target_h6, target_h12, {feature_columns_sql},
            count(*) FILTER (indicator_code = 'TERM2Y' AND value < 0) AS is_inverted
        FROM panel JOIN targets USING (economy_id, obs_date) GROUP BY ALL
        """,
    )


def build_input_rows(panel, horizon=6):
    required_columns = [*map(str.lower, SIX_FEATURES), f"target_h{horizon}"]
    complete_rows = {
        economy: [
            {**month, "target": month[f"target_h{horizon}"]}
            for month in months
            if all(month[column] is not None for column in required_columns)
        ]
        for economy, months in panel.items()
    }
    return {economy: months for economy, months in complete_rows.items() if months}


def fit_holdout_models(panel, features=FOUR_FEATURES, horizon=6):
    """Yield (economy, training rows, model, holdout scores) for each economy that can be fitted."""
    for economy, months in build_input_rows(panel, horizon).items():
        train, test = brute_force.split(months)
        if model := brute_force.fit(train, features):
            yield economy, train, model, model.scored(test)


def probabilities(training_panel, scoring_panel):
    return [
        (economy, month["obs_date"], sigmoid(model.score(month)))
        for economy, _, model, _ in fit_holdout_models(training_panel)
        for month in scoring_panel[economy]
        if all(month[feature.lower()] is not None for feature in FOUR_FEATURES)
    ]


@pytest.fixture(scope="module")
def panel(data_dir):
    return load_panel_months(data_dir)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    queries_without_sql = [name for name in QUERIES if name not in REFERENCE_SQL]
    with computed_ahead(spark, data_dir, queries_without_sql) as results:
        yield results


@pytest.fixture
def check(result_of):
    def assert_query_matches(name, expected, tolerance=TOLERANCE):
        assert expected
        assert_rows_equal(result_of(name), expected, tolerance)

    return assert_query_matches


def test_trained_models(check, panel):
    expected = [
        (economy, feature, len(train), mean, scale, coefficient, model.intercept)
        for economy, train, model, _ in fit_holdout_models(panel)
        for feature, mean, scale, coefficient in zip(
            FOUR_FEATURES, model.means, model.scales, model.coefficients
        )
    ]
    check("train_recession_model", expected)


def test_ranked_coefficients(check, panel):
    expected = []
    for economy, _, model, _ in fit_holdout_models(panel):
        sorted_coefficients = sorted(
            (round(c, 9), name) for name, c in zip(FOUR_FEATURES, model.coefficients)
        )
        for rank, (value, name) in enumerate(sorted_coefficients, 1):
            has_expected_sign = abs(value) <= 1e-6 or (value < 0) == (
                name in ("ACTIVITY", "INDUSTRY")
            )
            expected.append(
                (economy, rank, name, value, math.exp(value), has_expected_sign)
            )
    check("model_coefficients", expected)


def test_holdout_metrics(check, panel):
    expected = []
    for economy, _, _, scored in fit_holdout_models(panel):
        positives = sum(target for _, target in scored)
        flagged_targets = [target for score, target in scored if sigmoid(score) > 0.5]
        score_metrics = (
            average_precision(scored),
            roc_area(scored),
            brier_score(scored),
        )
        precision_recall = (
            sum(flagged_targets) / max(len(flagged_targets), 1),
            sum(flagged_targets) / max(positives, 1),
        )
        expected.append(
            (economy, len(scored), positives, *score_metrics, *precision_recall)
        )
    check("evaluate_holdout", expected)


def test_holdout_curves(check, panel):
    expected = []
    for economy, _, _, scored in fit_holdout_models(panel):
        positives = sum(target for _, target in scored)
        negatives = len(scored) - positives
        for point, threshold in enumerate(
            sorted({score for score, _ in scored}, reverse=True), 1
        ):
            flagged_targets = [target for score, target in scored if score >= threshold]
            true_positives = sum(flagged_targets)
            false_positives = len(flagged_targets) - sum(flagged_targets)
            rates = (
                true_positives / len(flagged_targets),
                true_positives / positives if positives else None,
                false_positives / negatives if negatives else None,
            )
            expected.append(
                (
                    economy,
                    point,
                    sigmoid(threshold),
                    true_positives,
                    false_positives,
                    *rates,
                )
            )
    check("holdout_curves", expected)


def test_calibration(check, panel):
    bins = defaultdict(list)
    for *_, scored in fit_holdout_models(panel):
        for score, target in scored:
            bins[min(int(sigmoid(score) * 10), 9)].append((score, target))
    expected = [
        (
            bin_index,
            len(scored),
            sum(target for _, target in scored),
            statistics.fmean(sigmoid(score) for score, _ in scored),
            statistics.fmean(target for _, target in scored),
            brier_score(scored),
        )
        for bin_index, scored in bins.items()
    ]
    check("probability_calibration", expected)


def test_feature_sets(check, panel):
    expected = [
        (
            economy,
            name,
            average_precision(scored),
            roc_area(scored),
            brier_score(scored),
            dict(zip(features, model.coefficients)).get("is_inverted"),
        )
        for name, features in {
            "four": FOUR_FEATURES,
            "five": FIVE_FEATURES,
            "six": SIX_FEATURES,
        }.items()
        for economy, _, model, scored in fit_holdout_models(panel, features)
    ]
    check("compare_feature_sets", expected)


def test_horizons(check, panel):
    expected = [
        (
            economy,
            horizon,
            len(train),
            len(scored),
            sum(target for _, target in scored),
            average_precision(scored),
            roc_area(scored),
        )
        for horizon in (3, 6, 12)
        for economy, train, _, scored in fit_holdout_models(panel, horizon=horizon)
    ]
    check("compare_horizons", expected)


def test_cross_validation(check, panel):
    expected = []
    for economy, months in build_input_rows(panel).items():
        for gap, fold in [
            (gap, fold) for gap in (0, 6) for fold in range(5) if len(months) >= 6
        ]:
            full_train, test = brute_force.split(months, fold)
            train = full_train[: max(len(full_train) - gap, 0)]
            scored = model.scored(test) if (model := brute_force.fit(train)) else None
            metrics = (
                (average_precision(scored), brier_score(scored))
                if model
                else (None, None)
            )
            expected.append((economy, gap, fold, len(train), *metrics))
    check("cross_validate_with_gap", expected)


def run_backtest(panel):
    for economy, months in build_input_rows(panel).items():
        for year in {month["obs_date"].year for month in months}:
            train = [
                month for month in months if month["obs_date"] <= date(year - 1, 6, 30)
            ]
            if model := brute_force.fit(train):
                yield from (
                    (
                        economy,
                        m["obs_date"],
                        len(train),
                        sigmoid(model.score(m)),
                        m["target"],
                    )
                    for m in months
                    if m["obs_date"].year == year
                )


def test_backtest(check, panel):
    check("walk_forward_backtest", list(run_backtest(panel)))


def test_recession_warnings(check, panel, data_dir):
    scored = list(run_backtest(panel))
    with connect_duckdb(data_dir) as connection:
        recessions = connection.sql(
            f"WITH {STORED_OBSERVATIONS_CTE}, {EPISODES_CTE} FROM recessions"
        ).fetchall()
    expected = []
    for economy, episode_number, start in recessions:
        prior_predictions = [
            (obs_date, lead_months, probability)
            for scored_economy, obs_date, _, probability, _ in scored
            for lead_months in [
                12 * (start.year - obs_date.year) + start.month - obs_date.month
            ]
            if scored_economy == economy and 1 <= lead_months <= 6
        ]
        first_warning = min(
            (
                (obs_date, lead_months)
                for obs_date, lead_months, p in prior_predictions
                if p > 0.5
            ),
            default=(None, None),
        )
        max_probability = max(
            (probability for *_, probability in prior_predictions), default=None
        )
        status = (
            "warned"
            if first_warning[0]
            else "missed" if prior_predictions else "not_scored"
        )
        expected.append(
            (
                economy,
                episode_number,
                start,
                status,
                len(prior_predictions),
                max_probability,
                *first_warning,
            )
        )
    check("recession_warnings", expected)


def test_sign_check(check, panel):
    expected = []
    for economy, train, _, _ in fit_holdout_models(panel):
        remaining = list(FIVE_FEATURES)
        while remaining:
            coefficients = dict(
                zip(remaining, brute_force.fit(train, remaining).coefficients)
            )
            sign_violations = [
                (round(abs(value), 9), name)
                for name, value in coefficients.items()
                if abs(value) > 1e-6
                and (value > 0) == (name in ("ACTIVITY", "INDUSTRY"))
            ]
            if not sign_violations:
                expected += [
                    (economy, name, None, value) for name, value in coefficients.items()
                ]
                break
            _, name = max(sign_violations)
            remaining.remove(name)
            expected.append(
                (economy, name, len(FIVE_FEATURES) - len(remaining), coefficients[name])
            )
    check("sign_check_elimination", expected)


def test_pooled_model(check, panel):
    pools = ([], [])
    for train, test in map(brute_force.split, build_input_rows(panel).values()):
        scaler = brute_force.fit_scaler(train, FOUR_FEATURES) if train else None
        for pool, months in zip(pools, (train, test)):
            pool += [
                (brute_force.standardize(m, FOUR_FEATURES, *scaler), m["target"])
                for m in months
            ]
    train, test = pools
    intercept, *coefficients = brute_force.minimise_loss(*zip(*train))
    brier = brier_score(
        [(intercept + math.sumprod(coefficients, z), target) for z, target in test]
    )
    expected = [
        (feature, coefficient, intercept, len(train), len(test), brier)
        for feature, coefficient in zip(FOUR_FEATURES, coefficients)
    ]
    check("pooled_recession_model", expected, tolerance=1e-7)


def test_published_probabilities(check, panel):
    check("publish_probabilities", probabilities(panel, panel))


def test_probabilities_with_regime(check, panel, data_dir):
    flags = brute_force.query_by_economy(
        data_dir, "FROM fact_macro_observations WHERE indicator_code = 'REGIME'"
    )

    def get_episode_as_of(economy, as_of):
        episode_number, state, previous = None, None, None
        for value in (
            flag["value"] for flag in flags[economy] if flag["obs_date"] <= as_of
        ):
            if previous is None or value not in (None, previous):
                episode_number = (episode_number or 0) + 1
                state = (
                    None
                    if value is None
                    else int(value.to_integral_value("ROUND_HALF_UP"))
                )
            previous = value
        return episode_number, state

    expected = [
        (*row, *get_episode_as_of(*row[:2])) for row in probabilities(panel, panel)
    ]
    check("probabilities_with_regime", expected)


def test_current_risk(check, panel):
    expected = [
        (
            economy,
            latest["obs_date"],
            sigmoid(model.score(latest)),
            *(latest[f.lower()] for f in FOUR_FEATURES),
        )
        for economy, _, model, _ in fit_holdout_models(panel)
        for latest in panel[economy][-1:]
    ]
    check("current_risk", expected)


def test_risk_contributions(check, panel):
    expected = []
    for economy, _, model, _ in fit_holdout_models(panel):
        latest = panel[economy][-1]
        z_scores = brute_force.standardize(
            latest, FOUR_FEATURES, model.means, model.scales
        )
        expected += [
            (
                economy,
                latest["obs_date"],
                name,
                float(latest[name.lower()]),
                z,
                c * z,
                model.intercept,
            )
            for name, z, c in zip(FOUR_FEATURES, z_scores, model.coefficients)
        ]
    check("risk_contributions", expected)


def test_refresh_retrains_on_merged_observations(check, data_dir):
    merged_panel = load_panel_months(data_dir, MERGED_OBSERVATIONS_CTE)
    check("refresh_risk_end_to_end", probabilities(merged_panel, merged_panel))


def test_streaming_scores_use_saved_models(check, panel, data_dir):
    check(
        "stream_risk_scores",
        probabilities(panel, load_panel_months(data_dir, MERGED_OBSERVATIONS_CTE)),
    )


def test_rescoring_uses_saved_models_and_flags_changes(check, panel, data_dir):
    merged_panel = load_panel_months(data_dir, MERGED_OBSERVATIONS_CTE)
    previous_probabilities = {row[:2]: row[2] for row in probabilities(panel, panel)}
    old_features, new_features = (
        {
            (e, m["obs_date"]): [m[f.lower()] for f in FOUR_FEATURES]
            for e in snapshot
            for m in snapshot[e]
        }
        for snapshot in (panel, merged_panel)
    )
    expected = []
    for economy, obs_date, probability in probabilities(panel, merged_panel):
        key = economy, obs_date
        is_unchanged = old_features.get(key) == new_features[key]
        change_type = (
            "new"
            if key not in previous_probabilities
            else "same" if is_unchanged else "revised"
        )
        expected.append(
            (*key, probability, previous_probabilities.get(key), change_type)
        )
    check("rescore_with_saved_models", expected)


def compute_pruning_outcomes(train, feature_names):
    """Return each feature's pruning outcome, keyed by column (its index in the sorted names, as a string)."""
    expected_signs = {
        "CREDIT": 1,
        "CLAIMS": 1,
        "is_inverted": 1,
        "ACTIVITY": -1,
        "INDUSTRY": -1,
    }
    columns = [str(index) for index in range(len(feature_names))]
    outcomes = {
        c: "constant" for c in columns if len({month[c] for month in train}) == 1
    }
    while remaining := [c for c in columns if c not in outcomes]:
        vifs = {c: brute_force.vif(train, c, remaining) for c in remaining}
        if (max_vif := max(vifs.values())) < 5:
            break
        tied = [c for c in remaining if math.isclose(vifs[c], max_vif, rel_tol=1e-6)]
        outcomes[max(tied)] = "collinear"
    while remaining := [c for c in columns if c not in outcomes]:
        coefficients = zip(remaining, brute_force.fit(train, remaining).coefficients)
        max_violation, column = max(
            (round(-expected_signs.get(feature_names[int(c)], 0) * v, 9), c)
            for c, v in coefficients
        )
        if max_violation <= 1e-6:
            break
        outcomes[column] = "wrong_sign"
    return {c: outcomes.get(c, "kept") for c in columns}


def test_training_with_feature_selection(check, data_dir):
    expected = []
    for economy, months in brute_force.load_wide_panel(data_dir).items():
        split_index = len(months) - len(months) // 6
        horizon, selected_features = brute_force.choose_horizon_and_features(
            months[:split_index], brute_force.load_sectors(data_dir)
        )
        if not selected_features:
            continue
        feature_names = sorted([*selected_features, "is_inverted"])
        months = [{**m, "is_inverted": int((m.get("TERM2Y") or 0) < 0)} for m in months]
        train, test = (
            [
                {"target": target}
                | {str(index): month[name] for index, name in enumerate(feature_names)}
                for month, target in brute_force.label_months(subset, horizon)
                if all(month[name] is not None for name in feature_names)
            ]
            for subset in (months[:split_index], months[split_index:])
        )
        outcomes = compute_pruning_outcomes(train, feature_names)
        if not (
            retained_columns := [
                column for column in outcomes if outcomes[column] == "kept"
            ]
        ):
            continue
        model = brute_force.fit(train, retained_columns)
        coefficients, scored = dict(
            zip(retained_columns, model.coefficients)
        ), model.scored(test)
        metrics = [
            f(scored) if test else None
            for f in (average_precision, roc_area, brier_score)
        ]
        model_summary = (horizon, model.intercept, len(train), len(test), *metrics)
        expected += [
            (
                economy,
                feature_names[int(column)],
                outcome,
                coefficients.get(column),
                *model_summary,
            )
            for column, outcome in outcomes.items()
        ]
    check("train_on_chosen_features", expected)


def test_screening_folds(check, data_dir):
    rows_by_economy = brute_force.query_by_economy(
        data_dir,
        f"""
        WITH {STORED_OBSERVATIONS_CTE}, {TARGETS_CTE}
        SELECT
            economy_id, indicator_code, obs_date, target_h6 AS target,
            value - min(value) OVER (PARTITION BY economy_id, indicator_code) AS value
        FROM panel JOIN targets USING (economy_id, obs_date)
        WHERE indicator_code NOT IN ('JOBLESS', 'TRIGGER', 'REGIME')
            AND value IS NOT NULL AND target_h6 IS NOT NULL
        """,
    )
    histories = defaultdict(list)
    for economy, months in rows_by_economy.items():
        for month in months:
            histories[economy, month["indicator_code"]].append(month)
    expected = []
    for key, months in histories.items():
        for fold in range(5 if len(months) >= 6 else 0):
            train, test = brute_force.split(months, fold)
            positives = [
                sum(month["target"] for month in subset) for subset in (train, test)
            ]
            fold_result = (None, None)
            if model := brute_force.fit(train, ["value"]):
                fold_result = (
                    model.coefficients[0],
                    average_precision(model.scored(test)),
                )
            expected.append((*key, fold, *positives, *fold_result))
    check("screening_fold_scores", expected)


def finite_or_none(value):
    return value if math.isfinite(value) else None


def test_variance_inflation(check, panel):
    expected = [
        (economy, name, term, finite_or_none(brute_force.vif(months, term, features)))
        for economy, months in build_input_rows(panel).items()
        for name, features in {"five": FIVE_FEATURES, "six": SIX_FEATURES}.items()
        for term in ("const", *features)
    ]
    check("feature_vif", expected)


def test_vif_elimination(check, panel):
    expected = []
    for economy, months in build_input_rows(panel).items():
        remaining = [
            name
            for name in SIX_FEATURES
            if len({month[name.lower()] for month in months}) > 1
        ]
        expected += [
            (economy, name, 0, None) for name in SIX_FEATURES if name not in remaining
        ]
        for step in range(1, len(remaining) + 1):
            vifs = {
                name: brute_force.vif(months, name, remaining) for name in remaining
            }
            max_vif = max(vifs.values())
            if max_vif < 5:
                expected += [(economy, name, None, vif) for name, vif in vifs.items()]
                break
            dropped_feature = max(
                n for n in remaining if math.isclose(vifs[n], max_vif, rel_tol=1e-6)
            )
            expected.append(
                (economy, dropped_feature, step, finite_or_none(vifs[dropped_feature]))
            )
            remaining.remove(dropped_feature)
    check("vif_elimination", expected)


def assert_quantiles(actual, sorted_values, quantile_levels):
    assert list(actual) == sorted(actual)
    for value, level in zip(actual, quantile_levels):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        rank_tolerance = 0.01 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= level * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def query_grouped_values(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return {
            (a, b): sorted(values) for a, b, values in connection.sql(sql).fetchall()
        }


def test_event_bands_approximate_exact_quantiles(result_of, data_dir):
    groups = query_grouped_values(
        data_dir,
        f"""
        SELECT kind, days_from_event, list(normalized_price)
        FROM ({events_sql.MARKET_EVENT_STUDY}) JOIN dim_tickers USING (ticker)
        WHERE normalized_price IS NOT NULL GROUP BY ALL
        """,
    )
    for kind, offset, count, *bands in result_of("approx_event_bands").collect():
        values = groups.pop((kind, offset))
        assert count == len(values)
        assert_quantiles(bands, values, (0.1, 0.5, 0.9))
    assert not groups


def test_indicator_quantiles_approximate_exact_quantiles(result_of, data_dir):
    groups = query_grouped_values(
        data_dir,
        """
        SELECT indicator_code, year(obs_date), list(value)
        FROM fact_macro_observations WHERE value IS NOT NULL GROUP BY ALL
        """,
    )
    actual_rows = result_of("approx_indicator_quantiles").collect()
    for code, year, count, min_value, max_value, *quantiles in actual_rows:
        values = groups.pop((code, year))
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert_quantiles(quantiles, values, (0.05, 0.5, 0.95))
    assert not groups


def test_reporting_coverage_approximates_exact_counts(result_of, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected_rows = connection.sql("""
            SELECT
                coalesce(CAST(year(obs_date) AS VARCHAR), 'all'), count(*),
                count(DISTINCT (economy_id, indicator_code)), count(DISTINCT economy_id)
            FROM fact_macro_observations WHERE value IS NOT NULL GROUP BY ROLLUP (year(obs_date))
            """).fetchall()
    actual_rows = sorted(result_of("approx_reporting_coverage").collect())
    for actual, expected in zip(actual_rows, sorted(expected_rows), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)
