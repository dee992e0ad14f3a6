"""Column expressions for text processing, all evaluated in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
)

# After lower-casing, a word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\P{ASCII}]++"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Tokenise text into lower-cased words, in order. Null text gives an empty array."""
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def indices(count: Column) -> Column:
    """Return 0 to ``count - 1``; empty if ``count <= 0``, where ``sequence`` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def concat_distinct(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join them with commas."""
    return array_join(sort_array(array_distinct(values)), ",")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), func)[0]
