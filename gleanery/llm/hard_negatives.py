"""Mine training triplets: an anchor, a same-label positive, and a different-label negative that scores almost as high.

Anchors are range-partitioned by label and direction into blocks, each with its own spanning tree. Candidates are
hash-partitioned into slabs. Each task traverses one block's tree against one slab (see `anchor_tree`) and emits only
the top k rows per score window, so neither anchors nor scores are collected or broadcast. A first search finds the
positives, whose scores define the windows for a second search that finds the negatives.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, size

from gleanery.llm.anchor_tree import TreeSearch, build_spanning_tree
from gleanery.llm.frames import materialize_with_row_ids
from gleanery.llm.vectors import is_finite, to_matrix
from gleanery.operators.keyed import skew_join, top_n_per_key
from gleanery.operators.tables import get_shuffle_partitions
from gleanery.sources.folders import scratch_table

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RESULT_COLUMNS = ("anchor_row", "window", "id", "score")
# A component this large overflows a 64-bit score unless multiplied by zero. Clipping keeps all distances finite.
_MAX_COMPONENT_VALUE = 2.0**200


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_anchors: int = 4096,
    slab_components: int = 1 << 20,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchor rows.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending key. An anchor's positives are the top ``n_positives`` other
    rows with its label. Each positive is paired with the top ``n_negatives`` rows with other labels that reach between
    ``min_percent`` and ``max_percent`` of its score, so a positive with a negative score gets none.

    The result is exact. Each task holds about ``block_anchors`` anchors, and candidates totalling ``slab_components``
    components. Every anchor is compared with every row; the more similar the anchors, the fewer rows are rescored.

    A row is skipped if its integer key, label or vector is null, or its vector has a null or non-finite component. Only
    vectors of the same dimension are compared, and scores that overflow 64 bits match no window. Duplicate rows count
    separately in every role. Other columns are ignored. The result is empty if there are no rows or no anchors.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "ask for at least one positive and one negative, and for ascending percents from 0 to 100"
        )
    valid_df = vectors.filter(
        isnotnull(key) & isnotnull(label) & is_finite(col(vector))
    )
    columns = (col(key).cast("long"), label, vector, size(vector), is_anchor)
    indexed_df = materialize_with_row_ids(
        valid_df.select(*columns).toDF(
            "id", "label", "vector", "dimension", "is_anchor"
        )
    )
    n_anchors, n_components = indexed_df.selectExpr(
        "count_if(is_anchor)", "zeroifnull(sum(dimension + 1))"
    ).first()
    n_blocks = max(ceil(n_anchors / block_anchors), 1)
    n_slabs = max(
        ceil(n_components / slab_components),
        ceil(get_shuffle_partitions(indexed_df) / n_blocks),
    )
    anchors = _build_anchor_trees(indexed_df.filter("is_anchor"), n_blocks, scale)
    search = partial(_search, n_slabs=n_slabs, scale=scale)

    unbounded_anchors_df = anchors.withColumn("windows", lit([[_LOWEST, _HIGHEST]]))
    positive_candidates_df = skew_join(
        indexed_df,
        scratch_table(anchors.select("label", "block").distinct()),
        ["label"],
        "inner",
    )
    positives_df = search(
        unbounded_anchors_df, positive_candidates_df, n_positives, same_label=True
    )
    by_anchor = positives_df.filter(
        f"score >= 0 OR {min_percent} = {max_percent}"
    ).groupBy(expr("anchor_row AS row_id"))
    anchor_positives_df = scratch_table(
        anchors.join(
            by_anchor.agg(expr("collect_list(struct(id, score)) AS positives")),
            "row_id",
        )
    )

    score_expr = "CAST(positive.score AS DECIMAL(19))"
    window_expr = f"array(bigint(ceil({score_expr} * {min_percent} / 100)), bigint(floor({score_expr} * {max_percent} / 100)))"
    windows_df = anchor_positives_df.selectExpr(
        "row_id", f"transform(positives, positive -> {window_expr}) AS windows"
    )
    negative_candidates_df = indexed_df.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    negatives_df = search(
        anchors.join(windows_df, "row_id", "left"),
        negative_candidates_df,
        n_negatives,
        same_label=False,
    )
    pairs_df = anchor_positives_df.selectExpr(
        "row_id AS anchor_row",
        "id AS anchor_id",
        "posexplode(positives) AS (window, positive)",
    )
    return negatives_df.join(pairs_df, ["anchor_row", "window"]).selectExpr(
        "anchor_id",
        "positive.id AS positive_id",
        "rank",
        "id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )


def _build_anchor_trees(anchors: DataFrame, n_blocks: int, scale: int) -> DataFrame:
    """Add each anchor's ``block``, its tree traversal index (``place``) and its parent's index (``parent``)."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        order, parents = build_spanning_tree(_quantise_vectors(block, scale))
        return (
            block.take(order)
            .append_column("place", [np.arange(len(order))])
            .append_column("parent", [parents])
        )

    with_signs_df = anchors.selectExpr(
        "*", "transform(slice(vector, 1, 16), x -> x > 0) AS signs"
    )
    partitioned_df = with_signs_df.repartitionByRange(
        n_blocks, "label", "signs", "row_id"
    )
    blocks_df = scratch_table(
        partitioned_df.selectExpr(
            *anchors.columns, f"spark_partition_id() % {n_blocks} AS block"
        )
    )
    output_schema = blocks_df.selectExpr(
        "*", "bigint(NULL) AS place", "bigint(NULL) AS parent"
    ).schema
    return scratch_table(
        blocks_df.groupBy("block", "dimension").applyInArrow(
            build_block_tree, output_schema
        )
    )


def _search(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    same_label: bool,
    n_slabs: int,
    scale: int,
) -> DataFrame:
    """Return (anchor_row, window, rank, id, score) for a block's top ``k`` candidates per anchor and score window."""

    def search_tile(block: pa.Table, slab: pa.Table) -> pa.Table:
        matches = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
        if len(block) and len(slab):
            block, slab = block.sort_by("place"), slab.sort_by("id")
            tree = TreeSearch(
                _quantise_vectors(block, scale),
                block["parent"].to_pylist(),
                _quantise_vectors(slab, scale),
            )
            unique_labels = block["label"].unique()
            anchor_labels, candidate_labels = (
                pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
                for side in (block, slab)
            )
            ids = slab["id"].to_numpy()
            row_ids = slab["row_id"].to_numpy()
            for anchor_index, (row_id, windows) in enumerate(
                zip(block["row_id"].to_pylist(), block["windows"].to_pylist())
            ):
                is_eligible = (
                    (candidate_labels == anchor_labels[anchor_index]) == same_label
                ) & (row_ids != row_id)
                for window, (top_indices, scores) in enumerate(
                    tree.visit(anchor_index, is_eligible, windows or (), k)
                ):
                    matches.append(
                        [
                            np.full_like(scores, row_id),
                            np.full_like(scores, window),
                            ids[top_indices],
                            scores,
                        ]
                    )
        return pa.table(list(np.hstack(matches)), _RESULT_COLUMNS)

    tile_keys = ("block", "dimension", "slab")
    blocks = anchors.selectExpr(
        "*", f"explode(sequence(0, {n_slabs - 1})) AS slab"
    ).groupBy(*tile_keys)
    slabs = candidates.selectExpr(
        "*", f"pmod(hash(row_id), {n_slabs}) AS slab"
    ).groupBy(*tile_keys)
    matches_df = blocks.cogroup(slabs).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    return top_n_per_key(
        matches_df, ["anchor_row", "window"], [desc("score"), "id"], k, "rank"
    )


def _quantise_vectors(table: pa.Table, scale: int) -> np.ndarray:
    return np.floor(
        scale
        * to_matrix(table["vector"]).clip(-_MAX_COMPONENT_VALUE, _MAX_COMPONENT_VALUE)
    )
