"""Vectorised solvers that fit many small logistic regressions per Arrow batch.

Histories of similar length are padded into one array, so a Newton step costs a few NumPy calls
for hundreds of fits. Arrays have shape (fit, month) or (fit, feature, month).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cyclespark.schemas import VALUE_DECIMALS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TICKS_PER_UNIT = 10**VALUE_DECIMALS
# Relative tolerance for floating-point error when converting a value to a scaled integer.
TICK_TOLERANCE = 1e-12
TOO_FINE = f"a feature has more than {VALUE_DECIMALS} decimal places; rescale or round it first"
MONTHS_PER_BLOCK = 25_000
MAX_STEPS = 200
STEP_TOLERANCE = 1e-8


def get_offsets_and_lengths(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's offset in ``list_array.flatten()`` and its length."""
    lengths = list_array.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def to_list_array(values: np.ndarray | pa.Array, length: int) -> pa.ListArray:
    """Split a flat array into lists of the given length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def to_scaled_integers(values: pa.Array) -> np.ndarray:
    """Convert values to fixed-point integers at the warehouse's decimal scale, for exact comparisons."""
    scaled = values.to_numpy(zero_copy_only=False) * float(TICKS_PER_UNIT)
    rounded = np.rint(scaled)
    if not np.allclose(scaled, rounded, rtol=TICK_TOLERANCE, atol=0):
        raise ValueError(TOO_FINE)
    return rounded.astype(np.int64)


def unpack(
    histories: pa.ListArray, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten all histories into scaled integers per column and a mask of months whose target is 1."""
    months = histories.flatten()
    features = np.stack(
        [to_scaled_integers(months.field(column)) for column in columns]
    )
    return features, months.field("target").to_numpy() == 1


def iter_fit_batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield fit indices in batches of similar history length, sized for the CPU cache."""
    sorted_indices = np.argsort(lengths, kind="stable")
    while len(sorted_indices):
        batch_size = 1 + MONTHS_PER_BLOCK // (1 + lengths[sorted_indices[-1]])
        yield sorted_indices[-batch_size:]
        sorted_indices = sorted_indices[:-batch_size]


def build_padded_indices(
    offsets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of each (fit, month) and a mask that is false for padding."""
    months = np.arange(lengths.max())
    mask = months < lengths[:, None]
    return np.where(mask, offsets[:, None] + months, 0), mask


def fit(
    features: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit standardised, class-balanced logistic regressions with a unit L2 penalty.

    ``features`` holds scaled integers, ``labels`` is boolean and ``mask`` is false for padding.

    Returns the ``intercept`` per fit, and per fit and feature the ``mean``, ``scale``,
    ``coefficient`` and ``direction`` (the exact sign of the positive class mean minus the negative
    class mean). The intercept and coefficients are NaN if either class is missing.
    """
    labels = labels & mask
    num_rows = mask.sum(axis=1, keepdims=True)
    num_pos = labels.sum(axis=1, keepdims=True)
    num_neg = num_rows - num_pos
    has_both_classes = ((num_pos > 0) & (num_neg > 0))[:, 0]

    # Subtract the first value so constant features are exactly 0 and large values keep their precision.
    origin = features[:, :, :1].sum(axis=2)
    shifted = (features - origin[:, :, None]) * mask[:, None, :]
    total = shifted.sum(axis=2)
    positive_total = (shifted * labels[:, None, :]).sum(axis=2)
    scaled_mean_diff = (
        positive_total.astype(object) * num_rows - total.astype(object) * num_pos
    )
    direction = np.sign(scaled_mean_diff).astype(np.int64)

    mean = total / np.maximum(num_rows, 1)
    centred = (shifted - mean[:, :, None]) * mask[:, None, :]
    std = np.sqrt((centred**2).sum(axis=2) / np.maximum(num_rows, 1))
    scale = np.where(std > 0, std, TICKS_PER_UNIT)

    # If the class means are equal for every feature, the optimum is exactly 0.
    params = np.where(
        has_both_classes[:, None], np.zeros(1 + features.shape[1]), np.nan
    )
    to_solve = has_both_classes & direction.any(axis=1)
    if to_solve.any():
        design = np.concatenate([mask[:, None, :], centred / scale[:, :, None]], axis=1)
        class_size = np.maximum(np.where(labels, num_pos, num_neg), 1)
        weight = mask * num_rows / (2 * class_size)
        params[to_solve] = _minimise_loss(
            design[to_solve], labels[to_solve], weight[to_solve]
        )
    return {
        "intercept": params[:, 0],
        "mean": (origin + mean) / TICKS_PER_UNIT,
        "scale": scale / TICKS_PER_UNIT,
        "coefficient": params[:, 1:],
        "direction": direction,
    }


def _minimise_loss(
    design: np.ndarray, labels: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Minimise the loss with Newton's method, halving any step that does not reduce the gradient norm."""
    num_fits, num_params, _ = design.shape
    penalty = np.r_[0.0, np.ones(num_params - 1)]
    params = np.zeros((num_fits, num_params))
    step = np.zeros((num_fits, num_params))
    best_norm = np.full(num_fits, np.inf)
    for _ in range(MAX_STEPS):
        trial = params + step
        probability = 0.5 + 0.5 * np.tanh((0.5 * trial[:, None, :] @ design)[:, 0])
        error = weight * (probability - labels)
        gradient = (design @ error[:, :, None])[:, :, 0] + penalty * trial
        curvature = weight * probability * (1 - probability)
        hessian = (design * curvature[:, None, :]) @ design.transpose(
            0, 2, 1
        ) + np.diag(penalty)

        gradient_norm = np.linalg.norm(gradient, axis=1)
        improved = gradient_norm < best_norm
        params[improved], best_norm[improved] = trial[improved], gradient_norm[improved]
        step /= 2
        step[improved] = -np.linalg.solve(
            hessian[improved], gradient[improved, :, None]
        )[:, :, 0]
        if np.abs(step).max() < STEP_TOLERANCE:
            return params + step
    raise ArithmeticError(f"a logistic fit did not converge in {MAX_STEPS} steps")


def average_precision(
    scores: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute the average precision of each fit, treating tied scores as a single threshold."""
    sort_key = np.where(mask, -scores, np.iinfo(np.int64).max)
    order = np.argsort(sort_key, axis=1)
    sort_key = np.take_along_axis(sort_key, order, axis=1)
    true_positives = np.cumsum(np.take_along_axis(labels & mask, order, axis=1), axis=1)

    is_threshold = np.ones_like(mask)
    is_threshold[:, :-1] = sort_key[:, :-1] != sort_key[:, 1:]
    increments = np.diff(
        np.maximum.accumulate(true_positives * is_threshold, axis=1), axis=1, prepend=0
    )
    precision = true_positives / np.arange(1, true_positives.shape[1] + 1)
    return (increments * precision).sum(axis=1) / np.maximum(true_positives[:, -1], 1)
