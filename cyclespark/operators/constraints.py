"""Validation of a batch of rows against database-style insert constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
)

from cyclespark.operators.selection import any_of, get_matching_condition_names
from cyclespark.sources.folders import materialize


@dataclass(frozen=True)
class Constraints:
    """Constraints that a batch of rows must satisfy.

    Attributes:
        row_rules: Row-level conditions by rule name, each true when a row violates the rule.
        key: The primary key columns. Null keys are left to the row rules.
        stored: Existing rows whose keys must not be reused.
        parents: Valid foreign key values, if the rows reference another table.
    """

    row_rules: Mapping[str, Column]
    key: Sequence[str]
    stored: DataFrame
    parents: DataFrame | None = None

    @property
    def rules(self) -> list[str]:
        """The names of all rules."""
        foreign_key_rules = [] if self.parents is None else ["foreign_key"]
        return [*self.row_rules, *foreign_key_rules, "duplicate_key", "stored_key"]


def find_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return each row once per ``rule`` it violates, without deduplicating."""
    key = list(constraints.key)
    existing_keys = constraints.stored.select(
        *key, lit(True).alias("stored_key")
    ).distinct()
    # Materialize the conflicting keys so the join back to the rows can use a broadcast when
    # there are few of them, and can split skewed partitions when one key is very frequent.
    conflicting_keys = materialize(
        df.groupBy(*key)
        .agg((count("*") > 1).alias("duplicate_key"))
        .join(existing_keys, key, "left")
        .filter("duplicate_key OR stored_key"),
        "bad-keys",
    )
    flagged_df = df.withColumns(dict(constraints.row_rules)).join(
        conflicting_keys, key, "left"
    )
    if constraints.parents is not None:
        parent_keys = constraints.parents.distinct().withColumn("has_parent", lit(True))
        flagged_df = flagged_df.join(
            materialize(parent_keys, "parents"), constraints.parents.columns, "left"
        )
        flagged_df = flagged_df.withColumn("foreign_key", isnull("has_parent"))
    violation_flags = {rule: col(rule) for rule in constraints.rules}
    return flagged_df.filter(any_of(violation_flags.values())).select(
        *df.columns,
        explode(get_matching_condition_names(violation_flags)).alias("rule"),
    )


def count_violations(
    df: DataFrame, violations: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Return ``rows_checked`` and the number of ``violations`` per rule, including rules with none."""
    checked_df = df.select(lit(None).cast("string").alias("rule"))
    counts = [
        struct(
            lit(rule).alias("rule"), count_if(col("rule") == rule).alias("violations")
        )
        for rule in rules
    ]
    return (
        checked_df.union(violations.select("rule"))
        .agg(
            count_if(isnull("rule")).alias("rows_checked"),
            array(*counts).alias("counts"),
        )
        .select("rows_checked", inline("counts"))
        .select("rule", "rows_checked", "violations")
    )
