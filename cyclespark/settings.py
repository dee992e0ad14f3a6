"""Series roles and configuration shared by the analyses."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

INVERSION_FLAG = "is_inverted"


@dataclass(frozen=True)
class Settings:
    """Series roles, thresholds and horizons. Series code matching is exact and case-sensitive.

    Attributes:
        as_of: The end date used to measure an ongoing episode; today if None.
        regime: The series that is 1 in a recession and 0 otherwise.
        trigger: The published warning signal that the model predicts.
        trigger_level: The threshold at or above which the warning signal fires.
        jobless: The unemployment rate series, from which the warning signal can be derived.
        curve: The yield spread series; a value below 0 means the curve is inverted.
        core: The series that most economies report.
        quarterly: Series with one observation per quarter, so a one-year lag is four rows.
        not_studied: Series excluded from event studies, as they define events or duplicate others.
        not_screened: Series excluded from feature screening to prevent label leakage.
        candidates: The candidate features in the model input: series codes and the inversion flag.
        features: The subset of candidates that the risk model uses.
        risk_lowering: Candidates with an expected negative coefficient; others should be positive.
        panel_start: The first year or month of the monthly panel.
        horizon: The risk model's forecast horizon, in months.
        horizons: The forecast horizons that are labelled, screened and compared.
        folds: The number of walk-forward folds; the last one is the holdout set.
        event_days: The event study window, in days on either side of a recession start.
        state_partitions: The number of state store partitions, fixed when a stream first starts.
    """

    as_of: date | None = None
    regime: str = "REGIME"
    trigger: str = "TRIGGER"
    trigger_level: float = 0.5
    jobless: str = "JOBLESS"
    curve: str = "TERM2Y"
    core: tuple[str, ...] = (
        "TERM2Y",
        "TERM3M",
        "JOBLESS",
        "CLAIMS",
        "MOOD",
        "ACTIVITY",
        "OUTPUT",
        "PRICES",
        "REGIME",
        "TRIGGER",
        "HOMES",
        "APPROVALS",
        "CREDIT",
        "FINCOND",
        "PAYROLL",
        "INDUSTRY",
    )
    quarterly: tuple[str, ...] = ("OUTPUT",)
    not_studied: tuple[str, ...] = (
        "ACTIVITY",
        "OUTPUT",
        "REGIME",
        "TRIGGER",
        "APPROVALS",
        "PAYROLL",
    )
    not_screened: tuple[str, ...] = ("JOBLESS", "TRIGGER", "REGIME")
    candidates: tuple[str, ...] = (
        "CREDIT",
        "ACTIVITY",
        "CLAIMS",
        INVERSION_FLAG,
        "PAYROLL",
        "INDUSTRY",
    )
    features: tuple[str, ...] = ("CREDIT", "ACTIVITY", "CLAIMS", "INDUSTRY")
    risk_lowering: tuple[str, ...] = ("ACTIVITY", "PAYROLL", "INDUSTRY")
    panel_start: str = "1990"
    horizon: int = 6
    horizons: tuple[int, ...] = (3, 6, 12)
    folds: int = 5
    event_days: int = 365
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        unknown_features = sorted(set(self.features) - set(self.candidates))
        if unknown_features:
            raise ValueError(
                f"features {unknown_features} are not among the candidates"
            )
        if self.horizon not in self.horizons:
            raise ValueError(
                f"horizon {self.horizon} is not among the horizons {self.horizons}"
            )
        if min(self.horizons) < 1 or self.folds < 1:
            raise ValueError("horizons and the number of folds must be positive")

    @classmethod
    def from_json(cls, json_str: str) -> Settings:
        """Parse settings from a JSON object of overrides; omitted fields keep their defaults."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(json_str).items()
        }
        if overrides.get("as_of"):
            overrides["as_of"] = date.fromisoformat(overrides["as_of"])
        return cls(**overrides)

    @property
    def features_with_inversion(self) -> tuple[str, ...]:
        """The model's features plus the inversion flag, for use in diagnostics."""
        return tuple(dict.fromkeys((*self.features, INVERSION_FLAG)))

    def series_behind(self, features: tuple[str, ...]) -> list[str]:
        """Return the distinct source series codes for the given features."""
        codes = (
            self.curve if feature == INVERSION_FLAG else feature for feature in features
        )
        return list(dict.fromkeys(codes))


DEFAULT_SETTINGS = Settings()
