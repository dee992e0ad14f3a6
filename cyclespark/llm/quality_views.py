"""Feature extraction and encoding for the two document views used in co-training.

The content view uses character and word statistics. The metadata view uses only what a crawler
records about a page: its sizes, line layout and source.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclespark.llm.arrays import (
    ALPHANUMERIC_TRANSLATION,
    chunk_texts,
    strings_to_bytes,
    split_words,
    to_lists,
    to_matrix,
)

CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~/",
    "".join(chr(code) for code in range(32) if chr(code) not in string.whitespace),
)
CONTENT_MEASURES = len(CHARACTER_CLASSES) + 7
PAGE_MEASURES = 4
# Byte and word pseudo-counts added to ratio denominators, so that very short texts do not produce
# extreme values.
SMOOTHING_BYTES, SMOOTHING_WORDS = 20, 4
# Classifiers are piecewise linear in each numeric feature, with this many segments over [0, 1].
NUM_PIECES = 10
CATEGORY_BUCKETS = 128


@dataclass(frozen=True)
class FeatureView:
    """An array column of numeric features in [0, 1], followed by any category hash buckets."""

    column: str
    measures: int
    categories: int = 0

    def features(self, arrays: pa.Array) -> np.ndarray:
        """Encode numeric features as piecewise linear ramps and categories as bucket indicators."""
        values = to_matrix(arrays, self.measures + self.categories).astype(np.float64)
        ramps = (
            values[:, : self.measures, None] * NUM_PIECES - np.arange(NUM_PIECES)
        ).clip(0, 1)
        buckets = np.zeros((len(values), CATEGORY_BUCKETS if self.categories else 0))
        np.put_along_axis(buckets, values[:, self.measures :].astype(int), 1, axis=1)
        return np.hstack(
            [ramps.reshape(len(values), self.measures * NUM_PIECES), buckets]
        )


def measure(texts: pa.Array) -> pa.Array:
    """Return a struct of ``content`` and ``page`` feature arrays for each text."""
    chunk_features = [
        (_content_features(chunk), _page_features(chunk))
        for chunk in chunk_texts(texts)
    ]
    arrays = [
        to_lists(np.vstack(parts).astype(np.float32)) for parts in zip(*chunk_features)
    ]
    return pa.StructArray.from_arrays(arrays, ["content", "page"])


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios, short, long and repeated word ratios, and mean word length."""
    num_texts = len(texts)
    data, offsets = strings_to_bytes(texts)
    class_lookup = bytearray(256)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        for byte in characters.encode():
            class_lookup[byte] = class_id
    byte_classes = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(byte_classes)
    characters = [
        np.diff(
            np.searchsorted(positions[byte_classes[positions] == class_id], offsets)
        )
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]

    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    term_keys, term_ids, term_counts = np.unique(
        words.rows << 32 | words.codes, return_inverse=True, return_counts=True
    )
    term_rows = term_keys >> 32
    max_repeats = np.zeros(num_texts)
    np.maximum.at(max_repeats, term_rows, term_counts - 1.0)
    bigrams = np.sort(
        (term_ids[:-1] << 32 | term_ids[1:])[words.rows[:-1] == words.rows[1:]]
    )

    def sum_by_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, num_texts)

    word_stats = [
        sum_by_text(words.rows, lengths <= 3),
        sum_by_text(words.rows, lengths > 20),
        sum_by_text(words.rows, lengths / 20),
        sum_by_text(term_rows, term_counts - 1),
        max_repeats,
        sum_by_text(words.rows[1:], term_ids[1:] == term_ids[:-1]),
        sum_by_text(term_rows[bigrams[1:] >> 32], bigrams[1:] == bigrams[:-1]),
    ]
    ratios = [
        *(np.array(characters) / (np.diff(offsets) + SMOOTHING_BYTES)),
        *(np.array(word_stats) / (words.counts + SMOOTHING_WORDS)),
    ]
    return np.sqrt(np.column_stack(ratios))


def _page_features(texts: pa.Array) -> np.ndarray:
    """Compute log-scaled size, line count and mean line length, and the compression ratio."""
    data, offsets = strings_to_bytes(texts)
    sizes = np.diff(offsets)
    line_counts = 1 + np.diff(
        np.searchsorted(np.flatnonzero(data == ord("\n")), offsets)
    )
    compressed_sizes = np.array(
        [len(zlib.compress(page, 1)) for page in np.split(data, offsets[1:-1])]
    )
    log_features = np.log2(1 + np.array([sizes, line_counts, sizes / line_counts])) / [
        [20],
        [12],
        [12],
    ]
    return np.column_stack(
        [*log_features, compressed_sizes / (sizes + SMOOTHING_BYTES)]
    )
