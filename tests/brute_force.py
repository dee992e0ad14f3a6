"""Naive reference implementations of the models and metrics, written from their definitions."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cyclespark.plans.features_sql import MONTHLY_PANEL
from tests.helpers import connect_duckdb

FOUR_FEATURES = ("CREDIT", "ACTIVITY", "CLAIMS", "INDUSTRY")
FIVE_FEATURES = (*FOUR_FEATURES, "is_inverted")
SIX_FEATURES = (*FIVE_FEATURES, "PAYROLL")


def query_by_economy(data_dir: str, sql: str) -> dict[int, list[dict]]:
    """Run a query and return its rows as dictionaries, grouped by economy and sorted by date."""
    grouped = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql).order("obs_date")
        for row in result.fetchall():
            record = dict(zip(result.columns, row))
            grouped[record["economy_id"]].append(record)
    return grouped


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(min(-log_odds, 700)))


@dataclass
class Model:
    features: Sequence[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    def score(self, month: dict) -> float:
        z_scores = standardize(month, self.features, self.means, self.scales)
        return self.intercept + sum(c * z for c, z in zip(self.coefficients, z_scores))

    def scored(self, months: list[dict]) -> list[tuple[float, int]]:
        return [(self.score(month), month["target"]) for month in months]


def fit_scaler(
    months: list[dict], features: Sequence[str]
) -> tuple[list[float], list[float]]:
    columns = [[Fraction(str(month[f.lower()])) for month in months] for f in features]
    means = [float(statistics.mean(column)) for column in columns]
    return means, [statistics.pstdev(column) or 1.0 for column in columns]


def standardize(
    month: dict, features: Sequence[str], means: list, scales: list
) -> list[float]:
    return [
        (float(month[f.lower()]) - m) / s for f, m, s in zip(features, means, scales)
    ]


def minimise_loss(z_scores: list[list[float]], targets: list[int]) -> list[float]:
    """Fit the intercept and coefficients with damped Newton steps until the gradient vanishes."""
    design = np.column_stack([np.ones(len(targets)), z_scores])
    y = np.array(targets)
    weight = len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    params = np.zeros(design.shape[1])
    for _ in range(1000):
        p = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weight * (p - y)) + penalty @ params
        if np.abs(gradient).max() < 1e-13 * len(y):
            return params.tolist()
        step = np.linalg.solve(
            (design.T * (weight * p * (1 - p))) @ design + penalty, gradient
        )
        params -= step / max(1, 2 * np.abs(step).max())
    raise AssertionError("no convergence")


def fit(months: list[dict], features: Sequence[str] = FOUR_FEATURES) -> Model | None:
    targets = [month["target"] for month in months]
    if set(targets) != {0, 1}:
        return None
    means, scales = fit_scaler(months, features)
    z_scores = [standardize(month, features, means, scales) for month in months]
    intercept, *coefficients = minimise_loss(z_scores, targets)
    return Model(features, means, scales, coefficients, intercept)


def split(months: list[dict], fold: int = 4) -> tuple[list[dict], list[dict]]:
    test_size = len(months) // 6
    train_size = len(months) - (5 - fold) * test_size
    return (
        (months[:train_size], months[train_size : train_size + test_size])
        if test_size
        else ([], [])
    )


def average_precision(scored: list[tuple[float, int]]) -> float:
    precisions = [
        statistics.fmean(target for score, target in scored if score >= threshold)
        for threshold, is_positive in scored
        if is_positive
    ]
    return statistics.fmean(precisions) if precisions else 0.0


def roc_area(scored: list[tuple[float, int]]) -> float | None:
    concordances = [
        (positive_score > negative_score) + (positive_score == negative_score) / 2
        for positive_score, target in scored
        if target
        for negative_score, other_target in scored
        if not other_target
    ]
    return statistics.fmean(concordances) if concordances else None


def brier_score(scored: list[tuple[float, int]]) -> float:
    return statistics.fmean((sigmoid(score) - target) ** 2 for score, target in scored)


def vif(months: list[dict], term: str, features: Sequence[str]) -> float:
    """Compute the variance inflation factor by exact Gram-Schmidt; NaN for a constant feature."""
    columns = {
        feature: np.array(
            [int(month[feature.lower()] * 10_000) for month in months], dtype=object
        )
        for feature in features
    }
    columns["const"] = np.ones(len(months), dtype=object)
    residual = columns.pop(term)
    total_ss = residual @ residual - (term != "const") * Fraction(
        residual.sum() ** 2, len(months)
    )
    if not total_ss:
        return math.nan
    # Scale each projection by its denominator so that all entries remain integers.
    regressors = list(columns.values())
    while regressors:
        basis = regressors.pop()
        basis = basis // (math.gcd(*basis) or 1)
        if squared_norm := basis @ basis:
            residual, *regressors = (
                v * squared_norm - basis * (v @ basis) for v in (residual, *regressors)
            )
            total_ss *= squared_norm**2
    factor = total_ss / (residual @ residual) if residual @ residual else math.inf
    return float(factor) if factor <= 1e8 else math.inf


def load_wide_panel(data_dir: str) -> dict[int, list[dict]]:
    """Return each economy's panel months in date order, as indicator code to value mappings."""
    economies = {}
    for economy_id, rows in query_by_economy(data_dir, MONTHLY_PANEL).items():
        months = defaultdict(dict)
        for row in rows:
            months[row["obs_date"]][row["indicator_code"]] = row["value"]
        economies[economy_id] = list(months.values())
    return economies


def load_sectors(data_dir: str) -> dict[str, str]:
    with connect_duckdb(data_dir) as connection:
        groups = dict(connection.sql("FROM indicator_groups").fetchall())
    group_by_code = {
        "ACTIVITY": "activity",
        "OUTPUT": "activity",
        "PAYROLL": "labor",
    } | groups
    sectors = ("credit", "activity", "labor", "production")
    return {code: group for code, group in group_by_code.items() if group in sectors}


def label_months(months: list[dict], horizon: int) -> list[tuple[dict, int]]:
    is_triggered = [(month.get("TRIGGER") or 0) >= 0.5 for month in months]
    return [
        (m, int(any(is_triggered[n + 1 : n + 1 + horizon])))
        for n, m in enumerate(months[:-horizon])
    ]


def screen(samples: list[tuple]) -> tuple[float, float] | None:
    """Return the cross-validated merit and skill scores for a series of (value, target) pairs.

    Returns None unless every training fold contains both classes.
    """
    fold_scores, test_targets = [], []
    for fold in range(5):
        train, test = split(samples, fold)
        negatives, positives = (
            [value for value, target in train if target == label] for label in (0, 1)
        )
        if not (negatives and positives):
            return None
        direction = np.sign(
            sum(positives) * len(negatives) - sum(negatives) * len(positives)
        )
        fold_scores.append(
            average_precision([(float(direction * v), target) for v, target in test])
        )
        test_targets += [target for _, target in test]
    mean_ap = statistics.fmean(fold_scores)
    base_rate = statistics.fmean(test_targets)
    return 0.75 * mean_ap + 0.25 * min(fold_scores), (
        (mean_ap - base_rate) / (1 - base_rate) if base_rate < 1 else 0.0
    )


def choose_horizon_and_features(
    months: list[dict], sector_by_code: dict[str, str]
) -> tuple[int | None, list[str]]:
    """Select an economy's forecast horizon and its features, ordered from best to worst."""
    candidates = []
    for horizon in (3, 6, 12):
        rows = label_months(months, horizon)
        scores_by_code = {
            c: screen([(m[c], y) for m, y in rows if m[c] is not None])
            for c in months[0]
        }
        ranked = sorted(
            (round(result[1], 9) <= 0, -round(result[0], 9), code)
            for code, result in scores_by_code.items()
            if result and code not in ("JOBLESS", "TRIGGER", "REGIME")
        )
        best_by_sector = {
            sector_by_code[code]: code
            for *_, code in reversed(ranked)
            if code in sector_by_code
        }
        extra_codes = [
            code
            for is_weak, _, code in ranked
            if not is_weak and code not in best_by_sector.values()
        ]
        if selected := [*best_by_sector.values(), *extra_codes][:6]:
            skill = round(
                statistics.fmean(scores_by_code[code][1] for code in selected), 9
            )
            candidates.append(
                (
                    len(best_by_sector),
                    skill,
                    horizon,
                    [c for *_, c in ranked if c in selected],
                )
            )
    max_coverage, best_skill, *_ = max(candidates, default=(0, 0))
    eligible = [
        c[2:]
        for c in candidates
        if c[0] == max_coverage and c[1] >= min(best_skill, 0.8 * best_skill)
    ]
    return max(eligible, default=(None, []))
