"""Compute shortest paths from roots by graph contraction. Chains, branched or not, take a logarithmic number of passes.

Each pass assigns the nodes random priorities. Every edge is grouped by the lowest priority in its neighborhood, forming
small connected clusters, and each graph's clusters are hash-partitioned into blocks of bounded size. A task removes
the nodes whose edges all lie in its block. It emits shortcut edges between the remaining nodes, along with the
distances from those nodes to each removed node. Depths are then propagated through the passes in reverse order.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import union_sources
from gleanery.sources.folders import scratch_table

# When ``from_root`` is true, ``source`` identifies a virtual root, distinct from the regular node with the same ID.
_EDGE_COLUMNS = ("graph", "source", "from_root", "target", "length")
# A node above this degree would create an oversized cluster, so its edges are assigned by their other endpoints.
_HUB_DEGREE = 64
_ROWS_PER_BATCH = 10_000


def compute_shortest_depths(
    roots: DataFrame, edges: DataFrame, block_links: int = 50_000
) -> DataFrame:
    """Compute the minimum hop count from each root to every reachable node, across many independent graphs.

    Takes roots (graph, root) and edges (graph, source, target), and returns (graph, root, node, depth). A task holds
    about ``block_links`` edges at a time; this setting does not affect the result.
    """
    root_edges = roots.selectExpr("graph", "root", "true", "root", "0L").toDF(
        *_EDGE_COLUMNS
    )
    unit_edges = edges.filter("source != target").selectExpr(
        "graph", "source", "false", "target", "1L"
    )
    links, n_links = _materialize_with_counts(
        root_edges.union(unit_edges).distinct(), "true"
    )
    removed_by_pass = []
    while n_links:
        contracted = _contract(links, block_links, seed=len(removed_by_pass))
        contracted, n_removed, n_remaining = _materialize_with_counts(
            contracted, "is_removed", "NOT is_removed"
        )
        if not n_removed and n_remaining == n_links:
            break
        removed_by_pass.append(contracted.filter("is_removed"))
        links = contracted.filter("NOT is_removed").select(*_EDGE_COLUMNS)
        n_links = n_remaining

    known_depths = [_search(links) if n_links else _propagate_depths(links.limit(0))]
    for removed_edges in reversed(removed_by_pass):
        depths = _merge_min_depths(
            _propagate_depths(removed_edges, union_sources(*known_depths))
        ).drop("is_better")
        known_depths.append(
            depths if removed_edges is removed_by_pass[0] else scratch_table(depths)
        )
    return union_sources(*known_depths)


def _materialize_with_counts(rows: DataFrame, *conditions: str) -> tuple:
    """Write ``rows`` to a scratch table and return it with a row count per condition, observed during the write."""
    observation = Observation()
    metrics = (count_if(expr(condition)).alias(condition) for condition in conditions)
    return scratch_table(rows.observe(observation, *metrics)), *(
        observation.get[condition] for condition in conditions
    )


def _contract(links: DataFrame, block_links: int, seed: int) -> DataFrame:
    """Run one contraction pass.

    Returns the edges between remaining nodes, plus edges from those nodes to removed ones, flagged ``is_removed``.
    """

    def priority_expr(node_col: str) -> str:
        return f"xxhash64({seed}, graph, {node_col})"

    endpoints = links.selectExpr(
        "graph",
        "stack(2, target, source, IF(from_root, NULL, source), target) AS (node, other)",
    )
    nodes = (
        endpoints.filter("node IS NOT NULL")
        .groupBy("graph", "node")
        .agg(
            expr("count(*) AS degree"),
            expr(
                f"min(least({priority_expr('node')}, {priority_expr('other')})) AS lot"
            ),
        )
    )
    hubs = nodes.filter(f"degree > {_HUB_DEGREE}").selectExpr(
        f"{priority_expr('node')} AS lot", "true AS is_of_hub"
    )
    cluster_expr = f"CASE WHEN degree > {_HUB_DEGREE} THEN NULL WHEN is_of_hub THEN {priority_expr('node')} ELSE lot END"
    clusters = skew_join(nodes, hubs, ["lot"]).selectExpr(
        "graph", "node", "degree", cluster_expr
    )
    joined = skew_join(
        links,
        links.groupBy("graph").agg(expr(f"ceil(count(*) / {block_links}) AS n_blocks")),
        ["graph"],
    )
    for side in ("source", "target"):
        joined = skew_join(
            joined,
            clusters.toDF("graph", side, f"{side}_degree", f"{side}_cell"),
            ["graph", side],
        )
    block_expr = "pmod(hash(nvl(least(source_cell, target_cell), xxhash64(source, target))), n_blocks) AS block"
    blocks = joined.selectExpr(
        *_EDGE_COLUMNS, "source_degree", "target_degree", block_expr
    ).groupBy("graph", "block")
    return blocks.applyInArrow(
        _contract_block,
        links.selectExpr(*_EDGE_COLUMNS, "boolean(NULL) AS is_removed").schema,
    )


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = pa.concat_batches(list(batches))
    for paths in batched(
        _shortest_paths_via_inner_nodes(links.to_pydict()), _ROWS_PER_BATCH
    ):
        first_idx, last_idx, lengths, is_removed = map(pa.array, zip(*paths))
        origins = links.select(["graph", "source", "from_root"]).take(first_idx).columns
        yield pa.record_batch(
            [*origins, links["target"].take(last_idx), lengths, is_removed],
            [*_EDGE_COLUMNS, "is_removed"],
        )


def _shortest_paths_via_inner_nodes(
    links: dict[str, list],
) -> Iterator[tuple[int, int, int, bool]]:
    """Run Dijkstra's algorithm from each boundary node or virtual root, expanding only the block's inner nodes.

    Yields (index of the origin's first outgoing edge, index of the path's last edge, length, whether the target is inner).
    """
    sources = list(zip(links["source"], links["from_root"]))
    targets = [(target, False) for target in links["target"]]
    lengths = links["length"]
    local_degrees = Counter(sources + targets)
    degrees = links["source_degree"] + links["target_degree"]
    inner_nodes = {
        node
        for node, degree in zip(sources + targets, degrees)
        if local_degrees[node] == degree and not node[1]
    }
    out_edges = defaultdict(list)
    for edge_idx, source in enumerate(sources):
        out_edges[source].append(edge_idx)
    for origin in out_edges.keys() - inner_nodes:
        visited = {origin}
        queue = sorted((lengths[edge_idx], edge_idx) for edge_idx in out_edges[origin])
        while queue:
            distance, edge_idx = heappop(queue)
            if (node := targets[edge_idx]) not in visited:
                visited.add(node)
                yield out_edges[origin][0], edge_idx, distance, node in inner_nodes
                for next_idx in out_edges[node] if node in inner_nodes else ():
                    heappush(queue, (distance + lengths[next_idx], next_idx))


def _search(links: DataFrame) -> DataFrame:
    """Compute depths for the hubs that contraction could not remove, relaxing edges until convergence."""
    depths, n_improved = _materialize_with_counts(
        _merge_min_depths(_propagate_depths(links)), "is_better"
    )
    while n_improved:
        candidates = _propagate_depths(
            links.filter("NOT from_root"), depths.filter("is_better")
        )
        depths, n_improved = _materialize_with_counts(
            _merge_min_depths(candidates, depths), "is_better"
        )
    return depths.drop("is_better")


def _propagate_depths(
    links: DataFrame, known_depths: DataFrame | None = None
) -> DataFrame:
    """Return candidate depths for the targets of edges that start at a root or at a node in ``known_depths``."""
    direct_depths = links.filter("from_root").selectExpr(
        "graph", "source AS root", "target AS node", "length AS depth"
    )
    if known_depths is None:
        return direct_depths
    joined = skew_join(
        links.filter("NOT from_root").withColumnRenamed("source", "node"),
        known_depths,
        ["graph", "node"],
        "inner",
    )
    return direct_depths.union(
        joined.selectExpr("graph", "root", "target", "depth + length")
    )


def _merge_min_depths(candidates: DataFrame, *previous_depths: DataFrame) -> DataFrame:
    """Return the minimum depth per (graph, root, node), flagging new or improved depths with ``is_better``."""
    baselines = (
        depths.selectExpr(*candidates.columns, "depth AS before")
        for depths in previous_depths
    )
    grouped = union_sources(
        candidates.selectExpr("*", "bigint(NULL) AS before"), *baselines
    ).groupBy("graph", "root", "node")
    return grouped.agg(
        expr("min(depth) AS depth"),
        expr("min(depth) IS DISTINCT FROM min(before) AS is_better"),
    )
