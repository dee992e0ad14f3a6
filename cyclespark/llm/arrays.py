"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels use many times their input size in memory, so they process each batch in chunks.
CHUNK_BYTES = 2**20

# Byte translation tables that define word boundaries. Both lowercase A to Z.
WHITESPACE_TRANSLATION = bytes(range(256)).lower()
ALPHANUMERIC_TRANSLATION = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in WHITESPACE_TRANSLATION
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, each with its row index and vocabulary index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64)


def slice_by_weight(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield one or more consecutive slices, each within ``capacity`` excluding its last item."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // capacity)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(weights)])
    )


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``CHUNK_BYTES``, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for chunk_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES
    ):
        yield texts[chunk_slice]
    # Workers are reused, so their allocators would otherwise retain earlier kernels' peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' contiguous bytes and their offsets. Only the offsets are copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray | bytes, offsets: np.ndarray, dtype=pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``strings_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, translation: bytes) -> TokenizedTexts:
    """Apply a byte translation table to the texts, then split them on ASCII whitespace."""
    data, offsets = strings_to_bytes(texts)
    translated = bytes_to_strings(
        data.tobytes().translate(translation), offsets, pa.large_string()
    )
    word_lists = pc.ascii_split_whitespace(translated)
    is_nonempty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    encoded = word_lists.flatten().filter(is_nonempty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    word_counts = np.bincount(row_indices, minlength=len(texts))
    return TokenizedTexts(
        row_indices, encoded.indices.to_numpy(), encoded.dictionary, word_counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_lists(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``, or per matrix row."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.ravel()
    )


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
