"""A generative label model that combines noisy labelling function votes into probabilistic labels.

Each labelling function (LF) fires or abstains depending on a latent class. An LF may also depend
on one other LF, so that correlated LFs are not double-counted. These dependencies form a Chow-Liu
forest. The accuracies, forest and class balance are all estimated by expectation-maximisation (EM).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cyclespark.llm.linear import sigmoid

UNKNOWN_LABEL = -1
# Each EM iteration increases the likelihood. Stop once all posteriors change by at most TOLERANCE.
MAX_ITERATIONS = 500
TOLERANCE = 1e-4
# Pseudo-counts by class and vote, encoding the prior that an LF is better than random.
PSEUDO_COUNTS = np.array([[1.98, 0.02], [1.5, 0.5]])


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``chances`` holds conditional vote probabilities, indexed by ``[lf, class, parent vote, vote]``.
    An LF with no dependency is its own parent.
    """

    balance: float
    parents: np.ndarray
    chances: np.ndarray
    # Fraction of each LF's votes that go to the positive class (its precision).
    accuracies: np.ndarray
    # Within-class correlation for each pair of LFs.
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of 0/1 votes, or its known label."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        log_odds = np.log(self.balance / (1 - self.balance)) + sum(
            log_ratios[lf][votes[:, parent], votes[:, lf]]
            for lf, parent in enumerate(self.parents)
        )
        return np.where(known_labels == UNKNOWN_LABEL, sigmoid(log_odds), known_labels)


def fit_label_model(
    votes: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns, each with a count and a label or ``UNKNOWN_LABEL``."""
    posterior = np.where(
        known_labels == UNKNOWN_LABEL, 1 - 0.4 ** votes.sum(axis=1), known_labels
    )
    for _ in range(MAX_ITERATIONS):
        model = _estimate_parameters(
            votes, np.array([counts * (1 - posterior), counts * posterior])
        )
        prev_posterior = posterior
        posterior = model.posterior(votes, known_labels)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=TOLERANCE):
            break
    return model


def _estimate_parameters(votes: np.ndarray, class_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected document counts per class and vote pattern (M-step)."""
    lf_indices = np.arange(votes.shape[1])
    class_totals = class_counts.sum(axis=1)
    vote_counts = class_counts @ votes
    both = np.array([(votes.T * weights) @ votes for weights in class_counts])
    only_a = vote_counts[:, :, None] - both
    only_b = vote_counts[:, None, :] - both
    neither = class_totals[:, None, None] - both - only_a - only_b
    # joint[a, b, class, vote of a, vote of b]
    joint = (
        np.array([[neither, only_b], [only_a, both]]).clip(0).transpose(3, 4, 2, 0, 1)
    )

    eps = 1e-9
    expected = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    expected /= (class_totals + eps)[:, None, None]
    mutual_info = (joint * np.log((joint + eps) / (expected + eps))).sum(axis=(2, 3, 4))
    # Apply the Bayesian information criterion (BIC) penalty for each dependency's two parameters.
    parents = _maximum_spanning_forest(mutual_info - np.log(class_totals.sum() + np.e))

    cell_counts = joint[parents, lf_indices]
    is_root = parents == lf_indices
    cell_counts[is_root] = cell_counts[is_root].sum(axis=2, keepdims=True)
    cell_counts += PSEUDO_COUNTS[:, None, :]

    covariance = (joint - expected)[..., 1, 1].sum(axis=2)
    std = np.sqrt(covariance.diagonal().clip(0)) + eps
    return LabelModel(
        balance=(class_totals[1] + 0.1) / (class_totals.sum() + 2),
        parents=parents,
        chances=cell_counts / cell_counts.sum(axis=3, keepdims=True),
        accuracies=(vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
        correlations=covariance / np.outer(std, std),
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum-weight forest, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best_weight = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weight, -1))
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weight)
        parents[improved], best_weight[improved] = node, weights[node, improved]
    return parents
