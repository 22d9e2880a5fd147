"""Row-level data quality rules. Each is a SQL predicate that fails a row when false or null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Rules = Mapping[str, str]


def failure_count_exprs(rules: Rules) -> list[Column]:
    """Build ``agg`` or ``observe`` expressions: ``total`` and a failure count per rule name."""
    counts = [
        expr(f"count_if({_failure_predicate(rule)}) AS `{name}`")
        for name, rule in rules.items()
    ]
    return [expr("count(*) AS total"), *counts]


def count_failures(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return ``expectation``, ``total`` and ``failed`` for each group and rule, in one pass."""
    counts = df.groupBy(*by).agg(*failure_count_exprs(rules))
    per_rule = counts.unpivot([*by, "total"], list(rules), "expectation", "failed")
    return per_rule.select(*by, "expectation", "total", "failed")


def passes(rules: Rules) -> Column:
    """Return a predicate that is true for rows satisfying every rule and false otherwise."""
    return expr(
        " AND ".join(f"NOT {_failure_predicate(rule)}" for rule in rules.values())
    )


def get_rejected_rows(df: DataFrame, rules: Rules, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the failing rows, with the failed rule names in ``broken_rules``."""
    names_sql = ", ".join(
        f"IF({_failure_predicate(rule)}, '{name}', NULL)"
        for name, rule in rules.items()
    )
    failed_rules = expr(f"array_compact(array({names_sql})) AS broken_rules")
    return df.where(~passes(rules)).select(*columns, failed_rules)


def _failure_predicate(rule: str) -> str:
    return f"(({rule}) IS NOT TRUE)"
