"""Tests for the URL filter against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import itertools
import random
import re

from cyclespark.llm.url_filter import classify_urls, create_rule_table
from cyclespark.session import configured
from tests.llm.corpus import with_conflicting_columns, lower, assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    "a.net/x",
    "://",
    "http://A.NET",
    "http://a.net:80/",
    "x://a.net?u=b://c/d",
]
EDGE_CASE_URLS += [
    "http://.net/",
    "http://anet/",
    "http://a.net./",
    "http://É.net/😀#/x",
    "h://net/\n",
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def apply_url_rules(page_id, url, rules):
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = lower(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_nested_rules_across_many_range_partitions(spark):
    rng = random.Random(1)
    hosts = [
        ".".join(p)
        for n in (1, 2, 3)
        for p in itertools.product(["a", "ab", "net"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("x/é", repeat=n)
        ),
    ]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in range(300)
    ]
    urls = [f"https://{host}{path}?q=/x" for host in hosts for path in paths]
    rows = [
        *enumerate(urls + EDGE_CASE_URLS + ["http://a.net/x/"] * 800),
        (3, urls[3]),
        (None, urls[9]),
    ]
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            classify_urls(pages(spark, rows), rules_df),
            [apply_url_rules(*row, rules) for row in rows],
        )


def test_falls_back_to_parent_rule_when_nested_rule_does_not_match(spark):
    rules = [
        ("block", "a.net", "/"),
        ("allow", "A.net", "/b"),
        ("allow", "a.net", "/b/c"),
    ]
    rows = [(1, "http://a.net/b/d"), (2, "http://w.a.net/c"), (3, "http://ba.net/b")]
    result_df = classify_urls(
        pages(spark, rows), create_rule_table(spark, rules), default="block"
    )
    assert_same_rows(
        result_df.select("page_id", "rule", "verdict"),
        [(1, "a.net/b", "allow"), (2, "a.net/", "block"), (3, None, "block")],
    )


def test_null_rule_fields_and_empty_tables(spark):
    rules_df = spark.createDataFrame(
        [("block", "net", None), (None, "a.net", "/"), ("allow", None, "/")],
        "verdict string, host string, path string",
    )
    pages_df = pages(spark, [(1, "http://a.net/x")])
    assert_same_rows(
        classify_urls(pages_df, rules_df), [(1, "a.net", "/x", "net", "block")]
    )
    assert_same_rows(
        classify_urls(pages_df, create_rule_table(spark, [])),
        [(1, "a.net", "/x", None, "allow")],
    )
    assert_same_rows(classify_urls(pages(spark, []), rules_df), [])
