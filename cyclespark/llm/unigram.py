"""A word unigram model with add-one smoothing, used as a baseline for stronger models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from cyclespark.llm.arrays import WHITESPACE_TRANSLATION, split_words
from cyclespark.llm.keyed_sums import MAX_BROADCAST_KEYS, count_keys, sum_values
from cyclespark.sources.folders import materialize


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``document``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``unigram_score`` per row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    The score is the sum of ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is the
    token's count in the rows where ``is_training`` is true, ``N`` is the total token count of those
    rows and ``V`` is their vocabulary size. A token is known if ``c > 0``. Words are identified by
    a 64-bit hash.

    ``document`` holds ``doc_id`` and a hash of ``text``; other columns are ignored. Null text is
    treated as empty, duplicate rows are all counted and returned, and empty input gives empty output.
    """
    counts_df = materialize(
        count_keys(documents, _hash_tokens, is_training), "word-counts"
    )
    count = col("count")
    total_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum(count), lit(0)), count_if(count > 0)
    ).first()
    value_columns = {
        "n_known": (count > 0).cast("double"),
        "unigram_score": log10((count + 1) / (total_tokens + vocab_size + 1)),
    }
    return sum_values(
        documents,
        _hash_tokens,
        counts_df.withColumns(value_columns),
        max_broadcast_keys,
    ).select(
        "document",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        "unigram_score",
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with 0 as each text's end token, and the token count per text."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    keys = np.zeros(len(words.rows) + len(texts), np.int64)
    keys[np.arange(len(words.rows)) + words.rows] = words.hashes().view(np.int64)
    return keys, words.counts + 1
