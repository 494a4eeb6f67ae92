"""Join-based graph traversals. Path lengths at least double per iteration, so long chains need few iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from gleanery.operators.keyed import skew_join, with_membership_flag
from gleanery.operators.tables import union_sources
from gleanery.sources.folders import checkpoint, scratch_table

# All pointer jumps in one iteration share a single shuffle of the known paths and a single write.
_JUMPS_PER_PASS = 4


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow edges (source, target) to each source's terminal node. A node may have at most one outgoing edge.

    Returns (source, target, hops). Target and hops are null if the path leads into a cycle.
    """
    edges = checkpoint(edges.selectExpr("source", "target", "1L AS hops"))
    path_dfs = [
        checkpoint(
            with_membership_flag(
                edges, edges.selectExpr("source AS target"), ["target"], "is_open"
            )
        )
    ]
    prev_n_open = None
    # If an iteration resolves no paths, no later one can: the remaining open paths lead into cycles.
    while (n_open := path_dfs[-1].filter("is_open").count()) not in (0, prev_n_open):
        known_paths = union_sources(
            *(df.filter("NOT is_open") for df in path_dfs[:-1]), path_dfs[-1]
        )
        extended_paths = path_dfs[-1].filter("is_open")
        for _ in range(_JUMPS_PER_PASS):
            extended_paths = _jump_pointers(extended_paths, known_paths)
        path_dfs.append(scratch_table(extended_paths))
        prev_n_open = n_open
    resolved_paths = (
        union_sources(*path_dfs)
        .filter("NOT is_open")
        .select("source", "target", "hops")
    )
    return union_sources(
        resolved_paths, path_dfs[-1].filter("is_open").select("source")
    )


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    next_paths = known_paths.selectExpr(
        "source AS target", "target AS beyond", "hops AS more", "is_open AS goes_on"
    )
    return skew_join(paths, next_paths, ["target"]).selectExpr(
        "source",
        "coalesce(beyond, target) AS target",
        "hops + coalesce(more, 0) AS hops",
        "goes_on IS TRUE AS is_open",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, given undirected edges (source, target).

    Returns (node, component). The minimum node of each component is omitted.
    """
    labels = edges.selectExpr("source AS node", "target AS component").limit(0)
    while not (edges := scratch_table(_canonicalize_edges(edges))).isEmpty():
        # Link each node to its minimum neighbour, then contract each resulting tree to its root.
        trees = resolve_terminal_nodes(
            edges.groupBy("source").agg(expr("min(target) AS target"))
        )
        roots = trees.selectExpr("source AS node", "target AS component")
        labels = _relabel(labels, "component", roots).unionByName(roots)
        edges = _relabel(_relabel(edges, "source", roots), "target", roots)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter("source != target")
    return non_loops.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    ).distinct()


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "_root"), [column])
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)
