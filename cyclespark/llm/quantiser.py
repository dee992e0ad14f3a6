"""Learn binary codes by iterative quantisation (Gong and Lazebnik, 2011) and size their index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ITQ_ITERATIONS = 20
# Length of the code prefix stored with every posting for computing Hamming distances.
SKETCH_BITS = 256
MAX_COMPONENTS = 256
MAX_TABLES = 256
SUBSTRING_BITS = range(6, 32)
# Estimated cost of one posting, including network and disk I/O, in Hamming distance computations.
POSTING_COST = 2048
TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes. Table ``t`` is keyed by ``width``-bit substring ``t``."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    width: int
    radius: int

    def bits(self, vectors: np.ndarray, num_bits: int) -> np.ndarray:
        """Return the first ``num_bits`` bits of each vector's code."""
        return (
            fold_to_dimension(vectors, len(self.centre)) - self.centre
        ) @ self.projection[:, :num_bits] > 0

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the first ``SKETCH_BITS`` bits of each code, packed into longs."""
        return np.packbits(self.bits(vectors, SKETCH_BITS), axis=1).view(np.int64)

    def substrings(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each vector's bucket key in the first ``num_tables`` hash tables."""
        bits = self.bits(vectors, num_tables * self.width).reshape(
            len(vectors), num_tables, self.width
        )
        return (bits @ (1 << np.arange(self.width))).astype(np.int32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision. Zero rows are left unchanged."""
    vectors = vectors.astype(np.float64)
    for norm_fn in (
        lambda v: np.abs(v).max(axis=1),
        lambda v: np.linalg.norm(v, axis=1),
    ):
        norms = norm_fn(vectors)[:, None]
        vectors /= np.where(norms > 0, norms, 1)
    return vectors


def fold_to_dimension(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Resize vectors by zero-padding and summing ``dimension``-long blocks, roughly keeping angles."""
    if vectors.shape[1] == dimension:
        return vectors
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % dimension)])
    return padded.reshape(len(vectors), -1, dimension).sum(axis=1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimises the binary quantisation error of centred points.

    Starting from a random rotation, alternate between assigning points to the nearest hypercube
    vertices and refitting the rotation. This balances the variance across bits and moves points
    away from the decision boundaries.
    """
    rotation = np.linalg.qr(rng.standard_normal([projected.shape[1]] * 2))[0]
    for _ in range(ITQ_ITERATIONS):
        codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation in directions that the sample does not span.
        u, _, vt = np.linalg.svd(projected.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors, and size the index for ``num_rows`` vectors.

    The hash tables and Hamming radius are chosen so that pairs exactly at the cosine threshold are
    found with the given recall. Bit agreement rates are estimated from simulated pairs at that
    angle.
    """
    rng = np.random.default_rng(0)
    # Rotations overfit their training points, so estimate agreement on a holdout set.
    train, holdout = np.split(sample, [len(sample) * 3 // 4])
    # Shrink the mean towards zero: in a small sample it would lie among the very vectors that are
    # being compared.
    centre = train.sum(axis=0) / (len(train) + sample.shape[1])
    directions = _projection_directions(train - centre, rng)
    projection = np.array([next(directions) for _ in range(SKETCH_BITS)]).T

    def bit_agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            ((left - centre) @ projection > 0) == ((right - centre) @ projection > 0)
        ).mean(1)

    def simulate_agreement(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        tangent = targets + l2_normalize(rng.standard_normal(points.shape))
        tangent = l2_normalize(
            tangent - points * (tangent * points).sum(axis=1, keepdims=True)
        )
        return bit_agreement(
            points, threshold * points + np.sqrt(1 - threshold**2) * tangent
        )

    anchors, negatives = holdout[rng.integers(len(holdout), size=(2, TRIAL_PAIRS))]
    # A few large clusters may dominate the sample, so random points must meet the recall too.
    random_points = l2_normalize(rng.standard_normal(anchors.shape))
    near_agreement = min(
        simulate_agreement(anchors, negatives),
        simulate_agreement(random_points, negatives),
        key=np.mean,
    )

    max_miss_rate = (1 - recall) / 2
    num_tables, width = _choose_index_layout(
        near_agreement, bit_agreement(anchors, negatives), num_rows, max_miss_rate
    )
    extra_directions = [
        next(directions) for _ in range(num_tables * width - SKETCH_BITS)
    ]
    radius = int(
        np.ceil(SKETCH_BITS * (1 - np.quantile(near_agreement, max_miss_rate / 4)))
    )
    return Quantiser(
        centre,
        np.column_stack([projection, *extra_directions]),
        num_tables,
        width,
        radius,
    )


def _projection_directions(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield one direction per bit, applying successive ITQ rotations to the principal components."""
    components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_COMPONENTS:]
    projected = centred @ components
    while True:
        yield from (components @ learn_rotation(projected, rng)).T


def _choose_index_layout(
    near_agreement: np.ndarray,
    far_agreement: np.ndarray,
    num_rows: int,
    max_miss_rate: float,
) -> tuple[int, int]:
    """Return the cheapest table count and key width that meet ``max_miss_rate`` for near pairs.

    If no layout qualifies, fall back to one table with a zero-bit key. That puts all vectors into
    a single bucket, giving an exact search.
    """
    layouts = []
    agreements, pair_counts = np.unique(near_agreement, return_counts=True)
    table_counts = np.arange(1, MAX_TABLES + 1)[:, None]
    for width in SUBSTRING_BITS:
        miss_rates = (
            (1 - agreements**width) ** table_counts @ pair_counts / len(near_agreement)
        )
        if miss_rates[-1] <= max_miss_rate:
            num_tables = int(np.argmax(miss_rates <= max_miss_rate)) + 1
            layouts.append(
                (
                    num_tables
                    * (POSTING_COST + num_rows * np.mean(far_agreement**width)),
                    num_tables,
                    width,
                )
            )
    return min(layouts)[1:] if layouts else (1, 0)
