"""Test the licence scan against an all-pairs reference implementation with no keyword prefilter."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, sort_array, struct, transform

from cyclespark.llm.license_rules import RULES, Evidence, Rule
from cyclespark.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    split_alphanumeric_words,
    make_edge_case_rows,
    assert_same_rows,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache\nLicense, Version 2.0.": {"apache", "apache-2.0"},
    "GNU Lesser General Public License v2.1": {"gpl", "lgpl-2.1"},
    "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0-or-later"},
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
    "https://creativecommons.org/licenses/by-nd/3.0/": {"cc-by-nd"},
    "Copyright (c) 2020. Alle Rechte vorbehalten.": {
        "copyright",
        "all-rights-reserved",
    },
    "Permit licenses; mit dem Zug; the apache licensee": set(),
}


def resolve_overlapping_matches(text, rules):
    normalized_text = " " + " ".join(split_alphanumeric_words(text))
    matches = [
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= |$)", normalized_text)
    ]

    def suppresses(a, b):
        if a[:2] == b[:2]:
            return (a[3].evidence, -a[2]) > (b[3].evidence, -b[2])
        if b[0] <= a[0] and a[1] <= b[1]:
            return False
        a_contains_b = a[0] <= b[0] and b[1] <= a[1]
        return a_contains_b or (
            a[0] < b[1] and b[0] < a[1] and a[3].evidence > b[3].evidence
        )

    return sorted(
        b[:3]
        for b in matches
        if b[3].pinned or not any(suppresses(a, b) for a in matches)
    )


def test_detects_known_license_statements(spark):
    result_rows = (
        scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {detection.label for detection in row.detections} for row in result_rows
    ] == list(LICENSE_STATEMENTS.values())
    assert [row.score > 0 for row in result_rows] == list(
        map(bool, LICENSE_STATEMENTS.values())
    )


def test_every_rule_match_contains_its_keyword():
    assert len(RULES) > 250
    for rule in RULES:

        @settings(max_examples=12, database=None, deadline=None, derandomize=True)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert rule.keyword in match.split(" "), rule

        assert_contains_keyword()


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(3)
    rule_phrases = [
        " ".join(re.findall(r"\w+", re.sub(r"\[sc\]", "s", r.pattern))) for r in RULES
    ]
    fragments = [
        *LICENSE_STATEMENTS,
        *rule_phrases,
        *["license", "mit license", "version 2", "or later"] * 30,
    ]
    rows = [
        (n, " ".join(rng.choices(fragments, k=12))) for n in range(300)
    ] + make_edge_case_rows(300)
    result_df = scan_licenses(documents(spark, rows))
    spans = sort_array(
        transform("detections", lambda d: struct(d.start, d.end, d.rule))
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", spans),
        [
            (
                doc_id,
                len(split_alphanumeric_words(text)),
                resolve_overlapping_matches(text, RULES),
            )
            for doc_id, text in rows
        ],
    )


def test_resolves_overlaps_by_containment_evidence_and_rule_order(spark):
    rules = [
        Rule("inner", "b", "b", Evidence.TAG),
        Rule("first", "b", "a b", Evidence.NAME),
        Rule("second", "b", "a b", Evidence.NAME),
        Rule("weaker", "b", "b c", Evidence.HINT),
        Rule("stronger", "b", "b d", Evidence.TERMS),
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(["b", "a b", "a b c", "a b d"])), rules
    )
    assert_same_rows(
        result_df.select("doc_id", "detections.label"),
        [(0, ["inner"]), (1, ["first"]), (2, ["first"]), (3, ["stronger"])],
    )


def test_handles_many_repeated_notices_and_empty_input(spark):
    repeated_notices_df = documents(
        spark, [(1, "Released under the MIT license, MIT license. " * 30_000)]
    )
    assert (
        scan_licenses(repeated_notices_df).select(size("detections")).first()[0]
        == 90_000
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
