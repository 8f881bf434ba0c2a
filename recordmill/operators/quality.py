"""Data-quality rules and key constraints, evaluated as aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, try_divide, when

from recordmill.errors import DataQualityError
from recordmill.functions.expressions import any_of, explode_alternatives, total


def count_by_rule(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return (rule_name, num_rows, share) for each rule in a single scan. A null condition is not a match."""
    counts = df.agg(
        count("*").alias("all_rows"),
        array(*(count_if(rule) for rule in rules.values())).alias("matches"),
    )
    per_rule = explode_alternatives(
        {"rule_name": name, "num_rows": col("matches")[i]}
        for i, name in enumerate(rules)
    )
    share = try_divide("num_rows", "all_rows").alias("share")
    return counts.select("all_rows", per_rule).select("rule_name", "num_rows", share)


def observe_rule_counts(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts `rows_read` and each rule's matches as `df` is written, with no extra pass."""
    observation = Observation()
    rule_counts = (count_if(rule).alias(name) for name, rule in rules.items())
    return (
        df.observe(observation, count("*").alias("rows_read"), *rule_counts),
        observation,
    )


def count_flag_overlap(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return co-occurrence counts (flag_a, flag_b, num_rows) for boolean flags; a self-pair gives the flag's total."""
    pairs = [
        (first, second)
        for first in sorted(flags)
        for second in sorted(flags)
        if first <= second
    ]
    counts = df.agg(
        array(*(count_if(col(first) & col(second)) for first, second in pairs)).alias(
            "both"
        )
    )
    return counts.select(
        explode_alternatives(
            {"flag_a": a, "flag_b": b, "num_rows": col("both")[i]}
            for i, (a, b) in enumerate(pairs)
        )
    )


def check_primary_key(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys and rows with a null key column."""
    return _constraint_summary(name, df.groupBy(*key).count(), key, col("count") > 1)


def check_foreign_key(
    name: str, df: DataFrame, key: Sequence[str], parent: DataFrame
) -> DataFrame:
    """Return a one-row summary of orphan keys (missing from `parent`) and rows with a null key column.

    Both sides are unioned and aggregated together, so hot keys are partially aggregated before the shuffle.
    """
    unioned = df.select(*key, lit(1).alias("_uses")).unionByName(
        parent.select(*key, lit(0).alias("_uses"))
    )
    counts = unioned.groupBy(*key).agg(
        F.sum("_uses").alias("count"), (F.min("_uses") == 1).alias("_orphan")
    )
    return _constraint_summary(name, counts, key, col("_orphan"))


def _constraint_summary(
    name: str, counts: DataFrame, key: Sequence[str], is_violation: Column
) -> DataFrame:
    has_null = any_of(col(column).isNull() for column in key)
    summary = counts.agg(
        count_if(is_violation & ~has_null).alias("bad_keys"),
        total(when(is_violation & ~has_null, col("count"))).alias("bad_rows"),
        total(when(has_null, col("count"))).alias("null_rows"),
    )
    is_satisfied = (col("bad_rows") == 0) & (col("null_rows") == 0)
    return summary.select(
        lit(name).alias("constraint_name"), "*", is_satisfied.alias("holds")
    )


def require_no_violations(
    violations: DataFrame, message: str, max_examples: int = 20
) -> None:
    """Raise `DataQualityError` with up to `max_examples` example rows if `violations` is not empty."""
    examples = violations.take(max_examples)
    if examples:
        raise DataQualityError(
            f"{message}: " + "; ".join(" ".join(map(str, row)) for row in examples)
        )
