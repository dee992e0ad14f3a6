"""Task-level helpers that tokenise texts and split the token sequences into pieces."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cyclespark.llm.arrays import (
    bytes_to_strings,
    lengths_to_offsets,
    concat_ranges,
    strings_to_bytes,
    hash_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Fragments are cached in Arrow arrays, which take a sixth of the memory of a dict.
CACHE_SCHEMA = pa.schema(
    {"hash": pa.uint64(), "fragment": pa.string(), "ids": pa.binary()}
)
MAX_CACHE_BYTES = 40 * 2**20


def _byte_mask(values) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


BLANKS, LETTERS, MARKS = map(
    _byte_mask, (b" \n", string.ascii_letters.encode(), b".,;:!?#$%&*)")
)
# UTF-8 leading bytes that can never start a whitespace character.
NON_WHITESPACE_MASK = _byte_mask(
    {*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
)


class CachingEncoder:
    """A tokenizer wrapper that encodes each distinct text fragment once and caches the result.

    A byte-level tokenizer never merges across the start of the whitespace before a word, or between
    a letter and punctuation. Splitting texts at those boundaries yields identical ids at a fraction
    of the cost. All other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.may_cut = _uses_plain_byte_level_split(json.loads(definition))
        # Added tokens are split off first, so the whitespace before one is not part of any word.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.starts_word = NON_WHITESPACE_MASK & ~_byte_mask(
            token.content.encode()[0] for token in added_tokens
        )
        self.end_id = end_id
        self.known = pa.RecordBatch.from_pylist([], CACHE_SCHEMA)
        self.by_hash = np.arange(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the length per text."""
        data, text_offsets = strings_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut and len(data) > 1:
            is_boundary[:-2] = BLANKS.take(data[:-1]) & self.starts_word.take(data[1:])
            is_boundary[text_offsets[1:] - 1] = False
            before_punctuation = np.flatnonzero(MARKS.take(data[1:]))
            is_boundary[
                before_punctuation[LETTERS.take(data[before_punctuation])] + 1
            ] = True
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = bytes_to_strings(
            data, fragment_offsets, pa.large_string()
        ).dictionary_encode()
        packed_ids, id_offsets = strings_to_bytes(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        id_offsets = (
            id_offsets[np.searchsorted(fragment_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.insert(packed_ids.view(TOKEN_ID_DTYPE), id_offsets[1:], self.end_id),
            np.diff(id_offsets) + 1,
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of each fragment, encoding and caching any misses.

        Entries are located by hash and verified by string comparison, so collisions are safe.
        """
        if self.known.nbytes > MAX_CACHE_BYTES:
            self.known, self.by_hash = self.known[:0], self.by_hash[:0]
        hashes = hash_strings(distinct_fragments)
        order = np.argsort(hashes)
        hashes = hashes[order]
        fragments = distinct_fragments.take(order).cast(pa.string())
        cache = self.known
        positions = np.searchsorted(cache["hash"].to_numpy()[self.by_hash], hashes)
        cache_rows = pa.array(self.by_hash).take(
            pa.array(positions, mask=positions == len(cache))
        )
        is_miss = pc.not_equal(cache["fragment"].take(cache_rows), fragments).fill_null(
            True
        )

        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        uncached = fragments.take(miss_indices)
        new_rows = len(cache) + np.arange(len(miss_indices))
        encodings = (
            self.tokenizer.encode(f, add_special_tokens=False)
            for f in uncached.tolist()
        )
        packed_ids = [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]
        cache = pa.concat_batches(
            [
                cache,
                pa.record_batch(
                    [hashes[miss_indices], uncached, packed_ids], CACHE_SCHEMA
                ),
            ]
        )
        self.known, self.by_hash = cache, np.insert(
            self.by_hash, positions[miss_indices], new_rows
        )
        cache_rows = pc.replace_with_mask(cache_rows, is_miss, pa.array(new_rows))
        return cache["ids"].take(cache_rows.take(np.argsort(order)))


def split_into_pieces(
    ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, dict]:
    """Split each text into pieces of ``capacity`` tokens, with any remainder in the first piece.

    Returns the index of each piece's source text and a dict of the piece columns.
    """
    piece_counts = -(-lengths // capacity)
    text_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros(len(lengths), np.int64), piece_counts)
    end = (lengths - (piece_counts - 1) * capacity)[
        text_indices
    ] + piece_indices * capacity
    length = np.minimum(end, capacity)
    packed_ids = bytes_to_strings(
        ids, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())
    position_columns = {
        "piece": piece_indices.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    return text_indices, {**position_columns, "ids": packed_ids}


def _uses_plain_byte_level_split(definition: dict) -> bool:
    """Return whether the byte-level split pattern alone determines the tokenizer's word boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (BLANKS | MARKS)[list(token["content"].encode())].any()
            for token in definition.get("added_tokens", [])
        )
    )
