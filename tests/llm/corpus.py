"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, when

SYLLABLES = "ba ko mi ru te lé sa no vi qu ßo da".split()
VOCABULARY = [a + b + c for a in ["", *SYLLABLES] for b in SYLLABLES for c in SYLLABLES]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key size score label words length root group tile count block kept host path part"


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words with occasional capitalisation, punctuation and line breaks."""
    rng = random.Random(str(seed))
    words = rng.choices(VOCABULARY, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        (word.title() if rng.random() < 0.1 else word) + separator
        for word, separator in zip(words, separators)
    ).strip()


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty, blank, Unicode and very long texts, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\n\x0b",
        "x",
        "\x00\x1c \u00a0İΣ 😀\r\n",
        generate_text("long", 60_000),
        "z" * 9_000,
    ]
    duplicate_row = (first_id + len(texts), generate_text("repeated", 30))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 30)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS.split()})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with partly null metadata and conflicting column names."""
    texts_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    metadata = {
        "lang": when(col("doc_id") % 3 > 0, "en"),
        "source": when(col("doc_id") % 7 > 0, concat(lit("src"), col("doc_id") % 2)),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(texts_df.withColumns(metadata))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order."""
    assert sorted(map(tuple, df.collect()), key=_row_sort_key) == sorted(
        expected, key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, list)])
