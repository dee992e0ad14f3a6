"""Detect licence statements using ordered signature rules.

Text is normalised to lower-cased words, so matching ignores case, punctuation and line breaks.
Keywords act as a prefilter: a rule's regex runs only if the text contains its keyword, so most
documents skip regex matching entirely. Overlapping detections are resolved as follows:

1. A detection contained in a longer one is suppressed, as the longer match is more specific.
2. For identical spans, the higher priority wins, then the earlier rule.
3. For partial overlaps, the lower-priority detection is suppressed.

A suppressed detection can still suppress others. Pinned rules are never suppressed.

The scan uses only DataFrame functions, processes each row independently and needs no shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    map_keys,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cyclespark.llm.expressions import bind_once, words
from cyclespark.llm.license_rules import RULES, Evidence, Rule

RULES_BY_KEYWORD_SCHEMA = (
    "map<string, array<struct<rule: int, pattern: string, label: string, priority: int,"
    " confidence: double, pinned: boolean>>>"
)
CONFIDENCE_BY_EVIDENCE = {
    Evidence.HINT: 0.4,
    Evidence.NAME: 0.7,
    Evidence.VERSION: 0.8,
    Evidence.NOTICE: 0.9,
    Evidence.TERMS: 0.95,
    Evidence.TAG: 1.0,
}


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections`` and ``score`` for each document.

    Detections are sorted by position. Each has zero-based word offsets ``start`` and ``end``
    (exclusive), ``label``, ``rule`` (an index into ``rules``), ``priority``, ``confidence`` and
    ``pinned``. ``score`` is the maximum confidence, or 0 if there are no detections.

    Null or empty text has zero words. Duplicate rows are preserved, ids may be null, columns
    other than ``doc_id`` and ``text`` are ignored, and empty input returns an empty DataFrame.
    """
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            {
                "rule": rule_index,
                "pattern": f" ({rule.pattern})(?![^ ])",
                "label": rule.label,
                "priority": rule.evidence.value,
                "confidence": CONFIDENCE_BY_EVIDENCE[rule.evidence],
                "pinned": rule.pinned,
            }
        )
    rule_map = from_json(lit(json.dumps(rules_by_keyword)), RULES_BY_KEYWORD_SCHEMA)
    matched_keywords = array_intersect("words", map_keys(rule_map))
    candidate_rules = flatten(
        transform(matched_keywords, lambda keyword: rule_map[keyword])
    )
    normalized = when(size("gated") > 0, concat(lit(" "), array_join("words", " ")))
    return (
        documents.select("doc_id", words("text").alias("words"))
        .withColumn("gated", candidate_rules)
        .withColumn(
            "by_rule", bind_once(normalized, lambda text: _matches(text, col("gated")))
        )
        .withColumn(
            "detections", bind_once(col("by_rule"), _drop_suppressed_detections)
        )
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            "detections",
            coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
        )
    )


def _matches(text: Column, rules: Column) -> Column:
    """Return an array of detections per matching rule. ``text`` needs a space before every word.

    Matches are wrapped in angle brackets so that their word offsets can be found in one pass.
    """

    def find_indices(tokens: Column, predicate) -> Column:
        return array_compact(
            transform(tokens, lambda word, i: when(predicate(word), i))
        )

    def find_detections(rule: Column) -> Column:
        metadata = [
            rule[name].alias(name)
            for name in ("label", "rule", "priority", "confidence")
        ]
        return bind_once(
            split(regexp_replace(text, rule.pattern, lit(" <$1>")), " "),
            lambda tokens: zip_with(
                find_indices(tokens, lambda word: word.startswith("<")),
                find_indices(tokens, lambda word: word.endswith(">")),
                lambda first, last: struct(
                    (first - 1).cast("long").alias("start"),
                    last.cast("long").alias("end"),
                    *metadata,
                    rule.pinned.alias("pinned"),
                ),
            ),
        )

    return transform(
        F.filter(rules, lambda rule: rlike(text, rule.pattern)), find_detections
    )


def _drop_suppressed_detections(by_rule: Column) -> Column:
    """Return the unsuppressed detections, sorted by position.

    Overlapping detections start less than the maximum span length apart, and each rule starts at
    most one detection per word. This bounds their distance in the sorted array, so the cost is
    linear in the number of detections.
    """

    def resolve_overlaps(detections: Column) -> Column:
        max_span = array_max(transform(detections, lambda d: d.end - d.start))

        def should_keep(detection: Column, i: Column, radius: Column) -> Column:
            neighbors = F.slice(
                detections, greatest(i - radius, lit(0)) + 1, 2 * radius + 1
            )
            return detection.pinned | ~exists(
                neighbors, lambda d: _suppresses(d, detection)
            )

        return bind_once(
            least(max_span * size(by_rule), size(detections)).cast("int"),
            lambda radius: F.filter(detections, lambda d, i: should_keep(d, i, radius)),
        )

    return bind_once(sort_array(flatten(by_rule)), resolve_overlaps)


def _suppresses(other: Column, detection: Column) -> Column:
    contains = (other.start <= detection.start) & (other.end >= detection.end)
    is_contained = (other.start >= detection.start) & (other.end <= detection.end)
    overlaps = (other.start < detection.end) & (detection.start < other.end)
    has_higher_priority = other.priority > detection.priority
    wins_tiebreak = (other.priority == detection.priority) & (
        other.rule < detection.rule
    )
    return (
        when(contains & is_contained, has_higher_priority | wins_tiebreak)
        .when(contains | is_contained, contains)
        .otherwise(overlaps & has_higher_priority)
    )
