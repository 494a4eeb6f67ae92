"""Cut a table into shards along a Hilbert curve, with built-in functions only.

Rows that are close on the curve are close in every dimension. Each shard therefore covers a small box of the
metadata space, and a reader that filters on any of the dimensions can skip most files by their statistics.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    grouping_id,
    lit,
    struct,
    transform,
    when,
)

from gleanery.llm.frames import pack_with_ids, unpack_columns
from gleanery.llm.ordering import as_limit, find_range_index, with_totals_before
from gleanery.operators.tables import prevent_filter_pushdown
from gleanery.sources.folders import scratch_table


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[Column],
    n_shards: int,
    *,
    size: Column | None = None,
    ties: Sequence[Column] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    Each dimension, of any ordered scalar type, is quantised to ``bits`` bits by its exact ranks. Rows are sorted
    by curve index and then by ``ties``, and cut into runs of equal total ``size``: no shard is off the mean by as
    much as the largest row. Without ``size``, the shards' row counts are at most one apart. A crowded cell is cut
    like any other stretch of the curve.

    Null is the lowest value of a dimension. A size that is null or below 1 counts as 1. Repeated rows get
    consecutive places. With few or very large rows some shards stay empty; an empty table gives no rows. Columns named
    like the three results are replaced.

    The cuts are planned on a table of the keys alone. The whole rows are shuffled once, to their run of the curve.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64 or bits > 16:
        raise ValueError(
            "expected a shard or more, and 1 to 63 bits in all with at most 16 for each dimension"
        )
    axes = {f"axis_{number}": dimension for number, dimension in enumerate(dimensions)}
    tie_keys = {f"tie_{number}": tie for number, tie in enumerate(ties)}
    weight = lit(1) if size is None else greatest(size.cast("long"), lit(1))
    table = pack_with_ids(rows, weight=weight, **axes, **tie_keys)
    keys = scratch_table(table.drop("row"))
    n_rows, total = keys.agg(count("*"), F.sum("weight")).first()
    index = prevent_filter_pushdown(
        hilbert_index(_quantise(keys, list(axes), n_rows, bits), bits)
    )
    on_curve = scratch_table(keys.withColumn("curve_index", index).drop(*axes))
    amounts = {"weight_before": col("weight"), "place": lit(1)}
    laid_out = partial(
        with_totals_before,
        on_curve,
        ["curve_index", *tie_keys, "row_id"],
        amounts,
        load="weight",
    )
    shard = expr(
        f"int(CAST(weight_before AS DECIMAL(20)) * {n_shards} DIV {total or 1}) AS shard"
    )
    # At most one row per shard.
    starts = scratch_table(
        laid_out().groupBy(shard).agg(F.min("place").alias("first_place"))
    )
    placed = laid_out(onto=table.withColumn("curve_index", index).drop(*axes)).select(
        "*", shard
    )
    slotted = placed.join(broadcast(starts), "shard", "left").withColumn(
        "slot", expr("place - first_place")
    )
    return unpack_columns(slotted, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new folder, as one subfolder per shard.

    Its partitions already are runs of the curve, so nothing is shuffled and each file holds consecutive slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """The place of a grid point on the Hilbert curve (Skilling, "Programming the Hilbert curve", 2004).

    The coordinates' bits are read from the highest down. Each one extends the Gray-coded index, and turns the
    remaining sub-cube: a set bit mirrors the first axis, a clear one swaps its own axis with the first.
    """
    axes = range(len(coordinates))
    steps = [
        f"({axis} AS axis, {1 << level} AS bit)"
        for level in reversed(range(bits))
        for axis in axes
    ]

    def descend(state: Column, step: Column) -> Column:
        point = state["point"]
        index = state["index"]
        lower_bits = step["bit"] - 1
        is_set = point[step["axis"]].bitwiseAND(step["bit"]) != 0
        swap = when(is_set, 0).otherwise(
            point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(lower_bits)
        )

        def turn(value: Column, axis: Column) -> Column:
            flips = when(is_set & (axis == 0), lower_bits).when(
                (axis == 0) | (axis == step["axis"]), swap
            )
            return value.bitwiseXOR(flips.otherwise(0))

        longer = index * 2 + index.bitwiseAND(1).bitwiseXOR(is_set.cast("long"))
        return struct(transform(point, turn).alias("point"), longer.alias("index"))

    start = struct(array(*coordinates), lit(0)).cast(
        "struct<point: array<int>, index: bigint>"
    )
    return aggregate(
        expr(f"array({', '.join(steps)})"), start, descend, lambda state: state["index"]
    )


def _quantise(
    table: DataFrame, axes: list[str], n_rows: int, bits: int
) -> list[Column]:
    """Each axis as a grid coordinate: the share of all rows below the middle of the value's own, in ``bits`` bits."""
    counts = table.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("left_out"), count("*").alias("n")
    )
    ranked = with_totals_before(
        scratch_table(counts), axes, {"below": col("n")}, by=["left_out"]
    )
    cell = expr(f"int((2 * below + n) * {1 << bits} DIV {2 * max(n_rows, 1)}) AS cell")
    # At most 2**bits rows per axis.
    cells = (
        ranked.groupBy("left_out", cell)
        .agg(as_limit(F.min(struct(*axes))).alias("lowest"))
        .collect()
    )
    coordinates = []
    for number, axis in enumerate(axes):
        others = (1 << len(axes)) - 1 - (1 << (len(axes) - 1 - number))
        own = sorted(
            (row for row in cells if row.left_out == others), key=lambda row: row.cell
        )
        rank = find_range_index(
            struct(axis), table.select(axis).schema, [row.lowest for row in own[1:]]
        )
        coordinates.append(lit([row.cell for row in own] or [0])[rank])
    return coordinates
