"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts values first and
assigns them to narrow buckets. The bucket totals identify which buckets contain a target rank, and only those
are searched.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.sources.folders import checkpoint

# Monotonic in the value. Each bucket is less than 1% wide, and the 64-bit integers span fewer than 12,000 buckets.
_VALUE_BUCKET_SQL = "bigint(signum(_value) * floor(128 * log1p(abs(_value))))"


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the count ``n``, the named quantiles and the named sums per group, over rows with a non-null value.

    Quantile p of n sorted values lies at position 1 + p(n - 1), interpolated linearly. ``value_expr`` and ``sums``
    are SQL expressions. Null keys are grouped like any other key.
    """
    sums = {"n": "1", **(sums or {})}
    value_counts = checkpoint(
        df.filter(f"({value_expr}) IS NOT NULL")
        .groupBy(*keys, F.expr(f"double({value_expr}) AS _value"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()))
        .selectExpr(
            f"struct({', '.join(keys)}) AS _group",
            f"{_VALUE_BUCKET_SQL} AS _band",
            "_value",
            *sums,
        )
    )
    ranks = {name: f"({p}D * (n - 1))" for name, p in quantiles.items()}
    covers_rank = " OR ".join(
        f"(_below <= ceil({rank}) AND floor({rank}) < _below + _n)"
        for rank in ranks.values()
    )
    target_buckets = (
        value_counts.groupBy("_group", "_band")
        .agg(*(F.expr(f"sum({name}) AS _{name}") for name in sums))
        .selectExpr(
            "*",
            "sum(_n) OVER (PARTITION BY _group ORDER BY _band) - _n AS _below",
            *(f"sum(_{name}) OVER (PARTITION BY _group) AS {name}" for name in sums),
        )
        .filter(covers_rank)
        .select("_group", "_band", "_below", *sums)
    )
    target_values = (
        value_counts.selectExpr("_group", "_band", "_value", "n AS _n")
        .join(target_buckets, ["_group", "_band"])
        .withColumn(
            "_below",
            F.expr(
                "_below + sum(_n) OVER (PARTITION BY _group, _band ORDER BY _value) - _n"
            ),
        )
        .filter(covers_rank)
    )
    quantile_exprs = (
        F.expr(f"{_build_interpolation_sql(rank)} AS {name}")
        for name, rank in ranks.items()
    )
    return (
        target_values.groupBy("_group", *sums)
        .agg(*quantile_exprs)
        .select("_group.*", *sums, *quantiles)
    )


def _build_interpolation_sql(rank: str) -> str:
    lower, upper = (
        f"max(IF(_below <= {round_fn}({rank}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"
