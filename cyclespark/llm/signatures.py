"""Compute shingle sets and MinHash signatures, and merge posting lists within a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cyclespark.llm.arrays import (
    WHITESPACE_TRANSLATION,
    chunk_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    split_words,
    to_lists,
    to_matrix,
)
from cyclespark.llm.components import find_component_roots, build_star_edges
from cyclespark.llm.tiles import tile_bounds

SIGNATURE_SCHEMA = "size int, digest binary, values array<int>, sketch array<long>"
# A sketch holds four bits of every coordinate, so sixteen coordinates fit into one long.
VALUES_PER_LONG = 16
LOW_BITS_MASK = 0x1111111111111111
SHINGLES_PER_BATCH = 2**19

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at the Jaccard threshold has too few
    colliding coordinates. That probability drops sharply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        if (
            self.coordinates not in range(VALUES_PER_LONG, 257, VALUES_PER_LONG)
            or self.min_collisions < 1
        ):
            raise ValueError(
                "coordinates must be a multiple of 16 up to 256, enough to collide"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def min_collisions(self) -> int:
        """The match threshold: the highest required collision count that meets ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as 64-bit hashes."""
        sets = [hashes for chunk in chunk_texts(texts) for hashes in self._sets(chunk)]
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set ``size`` and ``digest``, MinHash ``values`` and ``sketch``."""
        multipliers = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        signatures = []
        for chunk in chunk_texts(texts):
            sets = self._sets(chunk)
            sizes = np.array([len(hashes) for hashes in sets], np.int32)
            shingles = np.concatenate(sets)
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            minima = np.zeros((len(sets), self.coordinates), np.uint64)
            for coordinate, multiplier in enumerate(multipliers):
                minima[sizes > 0, coordinate] = np.minimum.reduceat(
                    shingles * multiplier, starts
                )
            values = mix64(minima)
            nibbles = (values & 15).reshape(len(sets), -1, VALUES_PER_LONG)
            sketches = (nibbles << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2)
            columns = {
                "size": sizes,
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                "values": to_lists(values.astype(np.int32)),
                "sketch": to_lists(sketches.view(np.int64)),
            }
            signatures.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(signatures)

    def merge_lists(self, postings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield edges connecting documents that share a posting list and meet the match threshold."""
        yield self._connect(postings, [self._collision_test(postings)])

    def confirm(self, members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Like ``merge_lists``, but also verify exact Jaccard similarity on the full ``shingles``."""
        bounds = tile_bounds(members)
        weights = np.add.reduceat(members["size"].to_numpy(), bounds[:-1])
        for tile_slice in slice_by_weight(weights, SHINGLES_PER_BATCH):
            batch = members[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            yield self._connect(
                batch, [self._collision_test(batch), self._overlap_test(batch)]
            )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE_TRANSLATION)
        # Zero-pad each text so shingles never span texts and a short text still forms one shingle.
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(len(words.rows)) + padding * words.rows] = words.hashes()
        shingles = padded[: starts[-1]]
        for offset in range(1, self.shingle_words):
            shingles = mix64(shingles) + padded[offset : offset + starts[-1]]
        shingles = mix64(shingles)
        lengths = np.maximum(words.counts - padding, words.counts > 0)
        sorted_runs = (
            np.sort(shingles[start : start + n])
            for start, n in zip(starts.tolist(), lengths.tolist())
        )
        return [
            np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]])
            for run in sorted_runs
        ]

    def _connect(
        self, batch: pa.RecordBatch, predicates: list[PairPredicate]
    ) -> pa.RecordBatch:
        """Self-join each posting list, vectorised across lists, and connect the matching pairs.

        Lists are sorted by set size, so each document's scan stops at the first entry too large to
        meet the threshold. Pairs already in the same connected component are skipped.
        """
        numerator, denominator = self.ratio
        ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
        sizes = batch["size"].to_numpy().astype(np.int64)
        lengths = np.diff(tile_bounds(batch))
        list_keys = np.repeat(np.arange(len(lengths)), lengths) << 32
        max_sizes = np.minimum(sizes * denominator // numerator, 2**32 - 1)
        stops = np.searchsorted(list_keys + sizes, list_keys + max_sizes, side="right")

        root = np.arange(len(ids))
        active = np.arange(len(batch))
        offset = 1
        while len(active := active[active + offset < stops[active]]):
            left = active[root[nodes[active]] != root[nodes[active + offset]]]
            for predicate in predicates:
                left = left[predicate(left, left + offset)]
            if len(left):
                endpoints = root[nodes[left]], root[nodes[left + offset]]
                root = find_component_roots(len(ids), *endpoints)[root]
            offset += 1
        return build_star_edges(ids, root)

    def _collision_test(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build a filter that compares sketches sixteen coordinates at a time, pruning pairs early.

        Four-bit values can collide by chance, which only causes false positives.
        """
        sketches = to_matrix(
            batch["sketch"], self.coordinates // VALUES_PER_LONG
        ).T.astype(np.uint64, "C")
        max_mismatches = self.coordinates - self.min_collisions

        def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = np.arange(len(left))
            mismatches = np.zeros(len(left), np.int64)
            for packed_values in sketches:
                diff_bits = packed_values[left[pairs]] ^ packed_values[right[pairs]]
                diff_bits |= diff_bits >> 2
                mismatches += np.bitwise_count(
                    (diff_bits | diff_bits >> 1) & LOW_BITS_MASK
                )
                pairs = pairs[mismatches <= max_mismatches]
                mismatches = mismatches[mismatches <= max_mismatches]
            return pairs

        return filter_pairs

    def _overlap_test(self, batch: pa.RecordBatch) -> PairPredicate:
        """Build an exact Jaccard filter. Shingles that occur in only one row are pruned up front."""
        numerator, denominator = self.ratio
        sizes = batch["size"].to_numpy().astype(np.int64)
        codes = (
            pc.list_flatten(batch["shingles"]).dictionary_encode().indices.to_numpy()
        )
        row_indices = np.repeat(np.arange(len(batch)), sizes)
        shared_keys = np.sort(
            (row_indices << 32 | codes)[np.bincount(codes)[codes] > 1]
        )
        shared_counts = np.bincount(shared_keys >> 32, minlength=len(batch))
        starts = lengths_to_offsets(shared_counts)

        def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_overlap = -(
                -numerator * (sizes[left] + sizes[right]) // (numerator + denominator)
            )
            pairs = np.flatnonzero(
                np.minimum(shared_counts[left], shared_counts[right]) >= min_overlap
            )
            left, right = left[pairs], right[pairs]
            probe_keys = shared_keys[concat_ranges(starts[left], shared_counts[left])]
            probe_keys += np.repeat((right - left) << 32, shared_counts[left])
            is_match = (
                shared_keys.take(np.searchsorted(shared_keys, probe_keys), mode="clip")
                == probe_keys
            )
            return pairs[
                np.add.reduceat(is_match, lengths_to_offsets(shared_counts[left])[:-1])
                >= min_overlap[pairs]
            ]

        return filter_pairs
