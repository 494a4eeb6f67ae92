"""Running totals over a whole table, or over groups of any size, from built-in functions alone."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from gleanery.operators.tables import get_shuffle_partitions

_SAMPLES_PER_RANGE = 32
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": f"{_TIMESTAMP_MICROS_FORMAT}XXXXX",
    "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
}


def as_limit(key: Column) -> Column:
    """A struct as the text that `rank_among` takes. Thousands of these make one literal, which plans at once."""
    return to_json(key, _LOSSLESS_JSON_OPTIONS)


def find_range_index(
    key: Column, key_type: StructType, limits: Sequence[str]
) -> Column:
    """How many of the ascending ``limits`` are at most the struct ``key``, by binary search. Nulls sort first."""
    if not limits:
        return lit(0)
    table = from_json(
        lit(f"[{','.join(limits)}]"),
        ArrayType(key_type.toNullable()),
        _LOSSLESS_JSON_OPTIONS,
    )
    steps = lit([1 << power for power in reversed(range(len(limits).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(table, rank + step - 1) <= key, rank + step
        ).otherwise(rank),
    )


def with_totals_before(
    table: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    load: str = "0",
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add for each of the ``amounts`` its sum over the earlier rows of the same ``by`` group.

    ``table`` is read several times and should be a written table; ``order`` must have no ties within a group.
    The order is cut into one range per shuffle partition. Rows are shuffled once, to their range, and summed
    there; a group that spans several ranges gets the totals of the earlier ones added. The result's partitions
    are the ranges, each sorted. They are balanced both in rows and in the SQL expression ``load``, such as bytes.

    ``onto`` holds the same rows with more columns. If given, it gets the totals instead, and is read only once.
    """
    rows = table if onto is None else onto
    key = struct(*by, *order)
    limits = _compute_range_bounds(
        table.select(key.alias("key"), expr(load).alias("load")),
        get_shuffle_partitions(table),
    )
    places = {
        "_range": find_range_index(key, table.select(*by, *order).schema, limits),
        "_group": struct(*by, lit(0)),
    }
    earlier_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group of a range can have begun earlier, so this table has at most one row per range.
    carried = (
        table.withColumns(places)
        .groupBy("_range", "_group")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_range",
            "_group",
            *(F.sum(name).over(earlier_ranges).alias(f"_{name}") for name in amounts),
        )
        .dropna(how="all", subset=[f"_{name}" for name in amounts])
    )
    earlier_rows = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranged = rows.withColumns(places).repartitionById(len(limits) + 1, "_range")
    inside = ranged.withColumns(
        {name: F.sum(amount).over(earlier_rows) for name, amount in amounts.items()}
    )
    totals = [
        (zeroifnull(name) + zeroifnull(f"_{name}")).alias(name) for name in amounts
    ]
    return inside.join(broadcast(carried), ["_range", "_group"], "left").select(
        *rows.columns, *totals
    )


def _compute_range_bounds(keys: DataFrame, n_ranges: int) -> list[str]:
    """Keys that cut the order into ranges of about equal size. They balance the work and never change a result."""
    n_rows, total = keys.selectExpr("count(*)", "sum(load)").first()
    share = (
        1 / max(n_rows, 1) + (col("load") / total if total else 1 / max(n_rows, 1))
    ) / 2
    drawn = keys.filter(rand(seed=0) < share * _SAMPLES_PER_RANGE * n_ranges)
    sample = drawn.agg(sort_array(collect_list("key")).alias("keys"))
    evenly_spaced = F.filter(
        "keys", lambda _, place: (place + 1) % _SAMPLES_PER_RANGE == 0
    )
    return sample.select(transform(evenly_spaced, as_limit)).first()[0]
