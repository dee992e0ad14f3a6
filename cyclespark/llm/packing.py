"""Pack tokenised documents into as few training sequences as possible, without truncation.

Spark tokenises the documents, splits them into pieces and builds a histogram of piece lengths,
whose size is bounded by the sequence length. ``packing_plan`` uses it to decide how many sequences
to build from each combination of lengths. Spark then ranks the pieces within each length and
assigns the n-th piece to the n-th slot of that length. A single plan therefore covers the whole
corpus, and planning cost is independent of corpus size.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cyclespark.llm.arrays import chunk_texts
from cyclespark.llm.batches import limit_text_batch_size
from cyclespark.llm.packing_plan import Plan, plan_sequences
from cyclespark.llm.tokens import CachingEncoder, split_into_pieces
from cyclespark.sources.folders import materialize

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the ``tokenizers`` file and terminated with ``eos_token_id``. The
    file defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR`` and is only read on the driver.
    Documents longer than ``capacity`` are split into full-length pieces, except that the first
    may be shorter. ``start`` is the piece's token offset in the document, and ``ids`` holds token
    ids as little-endian uint32 values.

    Null or empty text yields only the EOS token. Duplicate rows are treated as separate documents,
    ``doc_id`` may be null, columns other than ``doc_id`` and ``text`` are ignored, and empty input
    returns an empty DataFrame.
    """
    limit_text_batch_size(documents.sparkSession)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Store the encoder in the worker's copy of the broadcast to reuse its cache across tasks.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"], eos_token_id
            )
        encoder = tokenizer_bc.value["encoder"]
        for batch in batches:
            first_row = 0
            for chunk in chunk_texts(batch["text"]):
                rows, columns = split_into_pieces(*encoder.encode(chunk), capacity)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(rows + first_row), **columns}
                )
                first_row += len(chunk)

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and are filled contiguously
    from offset 0. Pieces of equal length are interchangeable and are assigned by their ids, so the
    result is deterministic. Other columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Raises ``ValueError`` if any length is not between 1 and
    ``capacity``. Empty input returns an empty DataFrame.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces are not 1 to {capacity} tokens long")

    # The slot table has one row per plan entry, so its size is bounded by the capacity alone.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )
    slot_index = col("rank") - col("first_rank")
    repeat_index = floor(slot_index / col("sequences"))
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < col("repeats") * col("sequences")))
        .select(
            "row.*",
            (col("first_sequence") + slot_index % col("sequences")).alias(
                "sequence_id"
            ),
            (col("first_offset") + repeat_index * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and ``pieces`` metadata."""
    part = struct(
        "offset", struct("doc_id", "piece", "offset", "length").alias("place"), "ids"
    )
    empty_bytes = lit(b"")
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", empty_bytes, lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            col("parts.place").alias("pieces"),
        )
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Map piece rank ranges to sequence ids and offsets, one row per (configuration, length)."""
    columns = [
        "length",
        "first_rank",
        "repeats",
        "first_offset",
        "sequences",
        "first_sequence",
    ]
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, repeats in configuration:
            rows.append(
                (
                    length,
                    next_rank[length],
                    repeats,
                    offset,
                    num_sequences,
                    first_sequence,
                )
            )
            next_rank[length] += repeats * num_sequences
            offset += repeats * length
        first_sequence += num_sequences
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each ``row`` a zero-based rank within its ``length``, salting to avoid skew.

    Rows are hashed into buckets, ranked within each bucket, then offset by the cumulative row
    count of the preceding buckets.
    """
    num_buckets = from_json(
        lit(str([math.isqrt(n) // 4 + 1 for n in histogram])), "array<int>"
    )
    bucket = pmod(xxhash64("doc_id", "piece"), num_buckets[col("length").cast("int")])
    bucketed = pieces.select("length", bucket.alias("bucket"), struct("*").alias("row"))
    offset_window = Window.partitionBy("length").orderBy("bucket")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select(
            "length",
            "bucket",
            (F.sum("count").over(offset_window) - col("count")).alias("before"),
        )
    )
    rank_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece"
    )
    return bucketed.join(
        bucket_offsets.hint("shuffle_hash"), ["length", "bucket"]
    ).select(
        "length",
        "row",
        (col("before") + row_number().over(rank_window) - 1).alias("rank"),
    )
