"""Compute a sequence packing plan from a histogram of piece lengths.

A configuration is a multiset of lengths that fits into a sequence. The configuration linear
program (Gilmore and Gomory, 1961) minimises the number of sequences, allowing fractional
configurations, subject to covering the demand for every length. It is solved by multiplicative
weights (Young, 2001): each length has a price, a knapsack dynamic program finds the highest-value
configurations, a fraction of each is added to the solution, and the prices of its lengths decay
according to the demand it covered. The fractional solution is then rounded to integer counts.

Time and memory depend only on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import numpy as np

# (length, count) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]
Plan = dict[Configuration, int]

# Maximum fraction of a length's demand covered per step. The cap is never below one piece.
STEP_FRACTION = 0.25
# Covering a length's full demand multiplies its price by exp(-LEARNING_RATE).
LEARNING_RATE = 0.1
# Configurations from a pricing pass are accepted while they retain this fraction of the best value.
ACCEPTANCE_THRESHOLD = 0.9
# Initial prices are slightly superlinear in length, since long pieces are harder to place.
STEEPNESS = 1.05


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return sequence counts by configuration, packing exactly ``histogram[n]`` pieces of length n.

    The last index of the histogram is the sequence capacity.
    """
    return (
        round_lp_solution(solve_lp_relaxation(histogram), histogram)
        if histogram.any()
        else {}
    )


def solve_lp_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Return a near-optimal fractional solution that covers each length's demand exactly."""
    demand = histogram.tolist()
    uncovered = histogram.astype(float).tolist()
    prices = (np.linspace(0, 1, len(histogram)) ** STEEPNESS).tolist()
    solution = defaultdict(float)

    def total_price(configuration: Configuration) -> float:
        return sum(prices[length] * count for length, count in configuration)

    while any(uncovered):
        candidates = price_configurations(np.array(prices), np.flatnonzero(uncovered))
        candidates.sort(key=total_price, reverse=True)
        min_price = ACCEPTANCE_THRESHOLD * total_price(candidates[0])
        for configuration in candidates:
            step = min(
                min(uncovered[length], max(STEP_FRACTION * demand[length], 1)) / count
                for length, count in configuration
            )
            if not step or total_price(configuration) < min_price:
                continue
            solution[configuration] += step
            for length, count in configuration:
                remaining = uncovered[length] - step * count
                uncovered[length] = (
                    remaining if remaining > 1e-12 * demand[length] else 0.0
                )
                prices[length] *= math.exp(
                    -LEARNING_RATE * step * count / demand[length]
                )
    return dict(solution)


def price_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> list[Configuration]:
    """Solve an unbounded knapsack for the highest-value configuration containing each length."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    best_pieces = [{}] * (capacity + 1)
    for space in range(lengths[0], capacity - lengths[0] + 1):
        feasible = lengths[: np.searchsorted(lengths, space, side="right")][::-1]
        # A small per-piece penalty breaks ties in favour of fewer pieces.
        values = prices[feasible] + best_value[space - feasible] - 1e-12
        best = values.argmax()
        best_value[space], best_pieces[space] = values[best], _add_piece(
            best_pieces[space - feasible[best]], feasible[best]
        )
    candidates = (
        _to_configuration(_add_piece(best_pieces[capacity - length], length))
        for length in lengths
    )
    return list(dict.fromkeys(candidates))


def round_lp_solution(
    solution: dict[Configuration, float], histogram: np.ndarray
) -> Plan:
    """Round a fractional solution to an integer plan that matches the histogram exactly.

    Lengths are processed in descending order. The remaining pieces of each length are allocated to
    the configurations in which it is the longest, in proportion to their weights. This pushes
    rounding errors onto shorter pieces, which are easier to place. When a length is exhausted, the
    best-fitting remaining pieces are substituted.
    """
    capacity = len(histogram) - 1
    unassigned = _UnassignedPieces(histogram)
    by_max_length = defaultdict(list)
    for configuration, weight in solution.items():
        by_max_length[configuration[0][0]].append((weight, configuration))

    plan = Counter()
    for length in reversed(np.flatnonzero(histogram).tolist()):
        candidates = sorted(by_max_length[length], reverse=True) or [
            (1.0, ((length, 1),))
        ]
        remaining_weights = np.cumsum([weight for weight, _ in reversed(candidates)])[
            ::-1
        ]
        for (weight, configuration), total in zip(candidates, remaining_weights):
            target_remaining = math.floor(
                unassigned.counts[length] * (1 - weight / total)
            )
            while unassigned.counts[length] > target_remaining:
                pieces = unassigned.nearest(configuration, capacity)
                needed = math.ceil(
                    (unassigned.counts[length] - target_remaining) / pieces[length]
                )
                plan[_to_configuration(pieces)] += unassigned.take(pieces, needed)
    return dict(plan)


class _UnassignedPieces:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.counts = histogram.tolist()
        self.lengths = np.flatnonzero(histogram).tolist()

    def nearest(self, configuration: Configuration, capacity: int) -> Counter:
        """Return the configuration's available pieces, plus the best fit for any free space."""
        pieces = +Counter({n: min(count, self.counts[n]) for n, count in configuration})
        space = capacity - sum(n * count for n, count in pieces.items())
        # Bitset subset sum, longest pieces first. Bit n of ``reachable`` is set if n is reachable.
        reachable, history = 1, []
        for length in reversed(self.lengths[: bisect.bisect(self.lengths, space)]):
            if reachable >> space:
                break
            for _ in range(min(self.counts[length] - pieces[length], space // length)):
                history.append((length, reachable))
                reachable = (reachable | reachable << length) & (2 << space) - 1
        target_sum = reachable.bit_length() - 1
        for length, reachable_before in reversed(history):
            if not reachable_before >> target_sum & 1:
                pieces[length] += 1
                target_sum -= length
        return pieces

    def take(self, pieces: Counter, max_sequences: int) -> int:
        """Consume pieces for up to ``max_sequences`` sequences and return the number filled."""
        num_sequences = min(
            max_sequences, *(self.counts[n] // count for n, count in pieces.items())
        )
        for length, count in pieces.items():
            self.counts[length] -= count * num_sequences
            if not self.counts[length]:
                self.lengths.remove(length)
        return num_sequences


def _add_piece(pieces: dict[int, int], length: int) -> dict[int, int]:
    return {**pieces, int(length): pieces.get(length, 0) + 1}


def _to_configuration(pieces: dict[int, int]) -> Configuration:
    return tuple(sorted(pieces.items(), reverse=True))
