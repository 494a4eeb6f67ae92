"""Count data quality rule violations. Each rule is a SQL predicate that is true for a violating row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def first_violation(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule a row violates, or null if it violates none."""
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN '{name}'" for name, predicate in rules.items()
        )
        + " END"
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, str], keys: Sequence[str], position: str
) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per group and ``check_name``.

    Each row contains ``n_rows``, ``n_violations``, ``first_position`` (the lowest ``position`` of a violation) and
    ``passes`` (whether the group satisfies all rules).
    """
    results_sql = ", ".join(
        f"struct('{name}' AS check_name, count_if({predicate}) AS n_violations,"
        f" min(IF({predicate}, {position}, NULL)) AS first_position)"
        for name, predicate in rules.items()
    )
    aggregated = df.groupBy(*keys).agg(
        expr("count(*) AS n_rows"), expr(f"array({results_sql}) AS results")
    )
    passes_sql = "forall(results, result -> result.n_violations = 0) AS passes"
    return aggregated.selectExpr(*keys, "n_rows", "inline(results)", passes_sql)
