"""Shared helpers for embedding operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    expr,
    forall,
    greatest,
)


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def has_direction(vector: Column) -> Column:
    """Check that the vector is finite and non-zero. Avoids higher-order functions so that Spark can use codegen."""
    max_abs = greatest(array_max(vector), -array_min(vector).cast("double"))
    # array_contains returns null instead of false if any component is null.
    has_no_nan = ~array_contains(vector, expr("float('NaN')"))
    return (has_no_nan & (max_abs > 0) & (max_abs < float("inf"))).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    components = np.asarray(pc.list_flatten(vectors), np.float64)
    return components.reshape(len(vectors), len(components) // len(vectors))


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, preserving its direction exactly and preventing overflow in products."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer key so that no key spans batches. Yields (batch, group offsets)."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        if group_starts[-1]:
            yield rows[: group_starts[-1]], group_starts
        pending = rows[group_starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
