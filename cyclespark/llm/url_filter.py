"""Classify URLs by host and path rules, using a sort-merge range join.

A rule's key is its host with the labels reversed, then ``#``, then its path, such as
``net.example#/en/``. All keys with that prefix form one interval in sort order, and any two
intervals are either nested or disjoint. A URL has one such key for each host suffix it could match.
Rules and URL keys are sorted together and scanned once. Each rule carries the stack of rules whose
intervals contain it. A URL inherits the preceding rule's stack and pops the rules whose intervals
have ended, which leaves the longest matching rule on top.

The rule table can be of any size. Rules are never broadcast, and a URL is never joined to a rule
that it does not match. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    last,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    reverse,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cyclespark.llm.expressions import ascii_lower, null_to_empty
from cyclespark.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Maximum number of labels in a domain name.
MAX_HOST_LABELS = 127


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return one row per page with ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict``, ``host`` and ``path``. Other
    columns are ignored. The host is the lowercased text from the first ``://`` up to ``/``, ``?``
    or ``#``, including any port and user name. The path runs from there up to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path. The
    rule with the longest combined host and path takes precedence. Ties go to the longer host, then
    to the blocking rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A rule with a null path matches every path. Rules with no verdict, no host or more than
    ``MAX_HOST_LABELS`` host labels are ignored. Duplicate pages are preserved, ids may be null,
    and either table may be empty.
    """
    stacks_df = materialize(_build_rule_stacks(rules), "url-rules")
    depths = [row.depth for row in stacks_df.select("depth").distinct().collect()]
    candidates_df = _match_preceding_rule(
        stacks_df.drop("depth"), _build_probe_keys(pages, depths)
    )

    matching_rules = F.filter("stack", lambda rule: col("key").startswith(rule.key))
    best_match = col("best")
    return (
        candidates_df.groupBy("page_id", "host", "path")
        .agg(
            F.max(try_element_at(matching_rules, lit(-1))).alias("best"),
            count_if(col("probe") == 0).cast("int").alias("copies"),
        )
        .withColumn("copy", explode(array_repeat(lit(True), "copies")))
        .select(
            "page_id",
            "host",
            "path",
            best_match.rule.alias("rule"),
            coalesce(best_match.verdict, lit(default)).alias("verdict"),
        )
    )


def _reversed_labels(host: Column | str) -> Column:
    return reverse(split(host, r"\."))


def _sort_key(labels: Column, path: Column | str) -> Column:
    """Build the sort key. Hosts and paths never contain ``#``, so a prefix match needs the full host."""
    return concat(array_join(labels, "."), lit("#"), path)


def _build_rule_stacks(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's ``key``, host ``depth`` and ``stack`` of enclosing rules.

    The stack runs from the outermost rule to the rule itself, so the path length bounds its size.
    """
    host, path = col("host"), col("path")
    labels = _reversed_labels(host)
    distinct_rules_df = (
        rules.select(
            ascii_lower(host).alias("host"),
            null_to_empty(path).alias("path"),
            "verdict",
        )
        .filter(
            (host != "")
            & col("verdict").isNotNull()
            & (size(labels) <= MAX_HOST_LABELS)
        )
        .groupBy("host", "path")
        .agg(
            max_by("verdict", struct(col("verdict") == BLOCK, "verdict")).alias(
                "verdict"
            )
        )
        .withColumn("key", _sort_key(labels, path))
    )
    entries_df = distinct_rules_df.select(
        col("key").alias("outer_key"),
        struct(
            (length(host) + length(path)).alias("length"),
            length(host).alias("host_length"),
            "key",
            concat(host, path).alias("rule"),
            "verdict",
        ).alias("entry"),
    )
    prefixes = transform(
        sequence(lit(0), length(path)), lambda n: _sort_key(labels, left(path, n))
    )
    return (
        distinct_rules_df.withColumn("outer_key", explode(prefixes))
        .select("key", size(labels).alias("depth"), "outer_key")
        .join(entries_df, "outer_key")
        .groupBy("key", "depth")
        .agg(sort_array(collect_list("entry")).alias("stack"))
    )


def _build_probe_keys(pages: DataFrame, depths: list[int]) -> DataFrame:
    """Build at least one probe key per page by truncating its host to each depth that has rules."""
    url = null_to_empty("url")
    keys = transform(
        lit(sorted(depths) or [1]),
        lambda depth: _sort_key(F.slice(_reversed_labels("host"), 1, depth), "path"),
    )
    return pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).select("*", posexplode(array_distinct(keys)).alias("probe", "key"))


def _match_preceding_rule(stacks_df: DataFrame, probes_df: DataFrame) -> DataFrame:
    """Attach to each probe the ``stack`` of the last rule at or before it in key order.

    Rows are range-partitioned evenly, splitting hot hosts and URLs to avoid skew. One task scans
    each partition, starting from the last stack of the preceding partitions. Range boundaries come
    from sampling, so the partitioning is materialized first: a retried task must see the same one.
    """
    is_probe = col("probe").isNotNull()
    partitioned_df = materialize(
        probes_df.unionByName(stacks_df, allowMissingColumns=True)
        .repartitionByRange("key", is_probe, "page_id")
        .withColumn("range_id", spark_partition_id()),
        "url-ranges",
    )
    preceding_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks_df = (
        partitioned_df.groupBy("range_id")
        .agg(max_by("stack", when(~is_probe, col("key"))).alias("stack"))
        .select(
            "range_id",
            last("stack", ignorenulls=True).over(preceding_window).alias("first_stack"),
        )
    )
    running_window = (
        Window.partitionBy("range_id")
        .orderBy("key", is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack = coalesce(
        last("stack", ignorenulls=True).over(running_window), "first_stack"
    )
    return (
        partitioned_df.join(initial_stacks_df.hint("shuffle_hash"), "range_id")
        .withColumn("stack", stack)
        .filter(is_probe)
    )
