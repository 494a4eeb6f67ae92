"""Skew-tolerant window calculations that avoid processing all rows of a key in one task.

A plain window sorts each key in a single task. This module first splits a key's rows into contiguous chunks.
A window runs within each chunk, and only the boundary rows are combined to carry results across chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from gleanery.operators.tables import get_shuffle_partitions

_SLICES_PER_PARTITION = 32
_QUANTILES = (0.0, 0.001, 0.02, 0.25, 0.5, 0.75, 0.98, 0.999, 1.0)


@dataclass(frozen=True)
class SequenceSpec:
    """A window specification that partitions rows by ``key`` and sorts them by the ``order`` columns.

    ``chunk`` is a SQL expression. Rows that share its value must be contiguous in that order; see
    `build_slice_id_sql`.
    """

    key: str
    order: Sequence[str]
    chunk: str


def build_slice_bounds_sql(position: str) -> str:
    """Build the SQL aggregate that computes bounds for `build_slice_id_sql`, for callers already scanning the data."""
    return f"percentile_approx({position}, array{_QUANTILES}, 2000)"


def build_slice_id_sql(
    df: DataFrame, position: str, bounds: Sequence[int] | None = None
) -> str:
    """Build SQL that buckets the integer expression ``position`` into many slices per shuffle partition.

    Slice widths follow the approximate quantiles, so gaps and extreme outliers do not skew rows into one slice.
    """
    bounds = bounds or df.selectExpr(build_slice_bounds_sql(position)).first()[0]
    if bounds is None:
        return "0"
    n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    cases = []
    for range_id, ((low, high), (q_low, q_high)) in enumerate(
        zip(pairwise(bounds), pairwise(_QUANTILES))
    ):
        width = (high - low) // (ceil((q_high - q_low) * n_slices) + 2) + 1
        in_range = f"{position} <= {high}" if q_high < 1 else "true"
        cases.append(f"WHEN {in_range} THEN ({range_id}, ({position}) DIV {width})")
    return f"CASE {' '.join(cases)} END"


def with_previous_row(
    df: DataFrame, spec: SequenceSpec, columns: Sequence[str], keep: str = "true"
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    Only rows matching the SQL predicate ``keep`` are returned. It may reference ``previous``, and is applied to
    each chunk's interior rows before the second shuffle.
    """
    values = f"struct({', '.join(columns)})"
    order_by = ", ".join(spec.order)
    chunk_window = f"(PARTITION BY _hash, {spec.key}, _chunk ORDER BY {order_by})"
    boundary_window = f"(PARTITION BY _hash, {spec.key}, _inside ORDER BY {order_by})"
    chunked = _repartition_by_chunk(df, spec).selectExpr(
        "*",
        f"lag({values}) OVER {chunk_window} AS previous",
        f"lead(true, 1, false) OVER {chunk_window} AS _has_next",
    )
    # Each chunk's first and last rows have a null `_inside`, so a key's boundary rows share one window partition.
    regrouped = (
        chunked.selectExpr(
            "*", "IF(previous IS NOT NULL AND _has_next, _hash, NULL) AS _inside"
        )
        .filter(f"_inside IS NULL OR ({keep})")
        .withColumn("_hash", xxhash64(spec.key, "_inside"))
    )
    lagged = regrouped.withColumn(
        "previous", expr(f"coalesce(previous, lag({values}) OVER {boundary_window})")
    )
    return lagged.filter(keep).drop("_hash", "_chunk", "_has_next", "_inside")


def get_change_points(df: DataFrame, spec: SequenceSpec, column: str) -> DataFrame:
    """Return each key's first row and every row where ``column`` differs from the previous row."""
    has_changed = f"previous IS NULL OR previous.{column} IS DISTINCT FROM {column}"
    return with_previous_row(df, spec, [column], keep=has_changed).drop("previous")


def with_run_number(
    df: DataFrame, spec: SequenceSpec, column: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, which numbers each key's runs of consecutive equal ``column`` values from 1."""
    key, order_by = spec.key, ", ".join(spec.order)
    chunk_window = f"(PARTITION BY _hash, {key}, _chunk ORDER BY {order_by})"
    boundary_window = f"(PARTITION BY {key}, _inside ORDER BY {order_by})"
    local_runs = (
        _repartition_by_chunk(df, spec)
        .selectExpr(
            "*",
            f"lag(struct({column})) OVER {chunk_window} AS _before",
            f"lead(true) OVER {chunk_window} AS _has_next",
        )
        .selectExpr(
            "*",
            f"count_if(_before IS DISTINCT FROM struct({column})) OVER {chunk_window} AS _local",
            "IF(_before IS NOT NULL AND _has_next, _hash, NULL) AS _inside",
        )
    )
    # A chunk's last row contributes its run count; its first row subtracts one if it continues the previous run.
    continues_run = f"_before IS NULL AND lag(struct({column})) OVER {boundary_window} <=> struct({column})"
    offsets = local_runs.selectExpr(
        "*", "IF(_has_next, 0, _local) AS _runs", f"{continues_run} AS _continues"
    ).selectExpr(
        "*", f"sum(_runs - int(_continues)) OVER {boundary_window} - _runs AS _offset"
    )
    return offsets.selectExpr(
        *df.columns, f"_local + first(_offset) OVER {chunk_window} AS {output_col}"
    )


def _repartition_by_chunk(df: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Repartition by key and chunk. Spark would otherwise reuse an existing partitioning by the key alone."""
    chunked = df.selectExpr("*", f"{spec.chunk} AS _chunk")
    return chunked.withColumn("_hash", xxhash64(spec.key, "_chunk")).repartition(
        "_hash"
    )
