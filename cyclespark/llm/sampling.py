"""Bounded samples for model fitting that are deterministic across runs and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest ``hash_col``, a 64-bit hash of a unique key.

    A plain top-k would collect ``sample_size`` rows from every partition in one place. Since hashes
    are uniform, a map-side filter first cuts ``total_rows`` down to about twice ``sample_size``.
    """
    fraction = (2 * sample_size + 100) / max(total_rows, 1)
    candidates_df = (
        df.filter(hash_col < int(2**64 * fraction) - 2**63) if fraction < 1 else df
    )
    return candidates_df.orderBy(hash_col).limit(sample_size)
