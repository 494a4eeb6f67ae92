"""Connected components over 64-bit node IDs, computed by alternating local contraction and global hooking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from gleanery.operators.keyed import skew_join
from gleanery.sources.folders import scratch_table

EDGE_SCHEMA = "high bigint, low bigint"
_MAX_EDGES_IN_MEMORY = 1 << 19


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for every node in the (high, low) edges, where root is the smallest node in its component.

    Each task first contracts its local edges into stars. Both endpoints of every edge are then relabelled with their
    smallest neighbour, which also halves long chains. This repeats until only stars remain. A large component causes
    a skewed join, which adaptive query execution splits; it is never collected into a single task.
    """
    while True:
        edges_df = scratch_table(edges_df.mapInArrow(_contract, EDGE_SCHEMA))
        candidates_df = edges_df.select(
            explode(array("high", "low")).alias("node"), "low"
        )
        min_neighbours_df = scratch_table(
            candidates_df.groupBy("node").agg(
                F.min("low").alias("root"), expr("min(low) < max(low) AS is_open")
            )
        )
        roots_df = min_neighbours_df.drop("is_open")
        if min_neighbours_df.filter("is_open").isEmpty():
            return roots_df
        joined_df = skew_join(
            skew_join(edges_df, roots_df.toDF("high", "left"), ["high"]),
            roots_df.toDF("low", "right"),
            ["low"],
        )
        # The edge from a node to its smallest neighbour keeps that node as an endpoint, so the node stays connected.
        endpoints_df = joined_df.selectExpr(
            "IF(low = left, high, left) AS left", "right"
        ).filter("left != right")
        edges_df = endpoints_df.selectExpr(
            "greatest(left, right) AS high", "least(left, right) AS low"
        )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def build_edge_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Concatenate the edge arrays, contract them into stars and return the result as a record batch."""
    return pa.record_batch(
        list(contract_to_stars(np.hstack([np.empty((2, 0), np.int64), *edge_arrays]))),
        ["high", "low"],
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield build_edge_batch(buffer)
            buffer, n_buffered = [], 0
    yield build_edge_batch(buffer)
