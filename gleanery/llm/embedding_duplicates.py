"""Group near-duplicate embeddings by cosine similarity without materializing a row per pair.

1. Identical vectors are deduplicated into one node.
2. Each node is hashed to its `CrossPolytope` buckets as a compact sketch. Each bucket is split into *candidate groups*
   (``circle``): the connected components of similar sketches. A group's id is its member with the lowest random
   priority (``lot``), so all hash tables that find the same group give it the same id. Only vectors that belong to a
   candidate group are fetched.
3. Nodes within half the threshold angle of their first group's leader form a *core*. By the triangle inequality, all
   pairs in a core are linked, so dense clusters of near duplicates are counted without pairwise comparison.
4. The remaining pairs in a group are verified by exact cosine similarity, tile by tile. A pair is counted only in the
   first group that contains it. Each tile emits one count and one edge per node for the connected components step.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from gleanery.llm.components import find_connected_components, contract_to_stars
from gleanery.llm.cross_polytope import (
    SKETCH_WORDS,
    CrossPolytope,
    padded_width,
    max_sketch_distance,
)
from gleanery.llm.frames import materialize_with_row_ids, pack_columns, unpack_columns
from gleanery.llm.ragged import HASH_MULTIPLIER, lengths_to_offsets
from gleanery.llm.vectors import has_direction, to_matrix, rescale_rows, rebatch_by_key
from gleanery.operators.keyed import find_hot_keys, skew_join
from gleanery.operators.tables import get_shuffle_partitions
from gleanery.sources.folders import scratch_table

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
_BUCKET_ENTRY_FIELDS = {
    "bucket": "long",
    "is_home": "boolean",
    "lot": "int",
    "node": "long",
    **dict.fromkeys(_SKETCH_COLUMNS, "long"),
}
_MIN_BUCKET_BITS, _NODES_PER_BUCKET = 18, 16
# Detect hot buckets from a 1/64 sample of nodes (the lowest `lot` values). The threshold implies about 1,000 in total.
_LOW_LOTS = -(1 << 31) + (1 << 26)
_CROWDED_FROM = 16
_MIN_STRIPE, _MAX_STRIPE = 64, 1024
_COMPONENTS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
# Spark's xxhash64 skips nulls, so hashing a null returns the seed.
_NULL_HASH = 42


def find_duplicate_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    n_probes: int = 8,
    bucket_bits: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links`` (number of directly linked rows), ``component_id`` (smallest key in the component) and ``kept``.

    Pairs below ``min_cosine``, computed in double precision, are never linked. A pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. This holds at any scale: above four
    million vectors, ``bucket_bits`` grows to keep buckets small and the number of hash tables is adjusted to match.
    Buckets and neighbour lists are never truncated.

    A row is kept with no links if its key is null, or its vector is null, empty, all zero or has a null or non-finite
    component. Vectors of different dimensions are not linked. Duplicate rows are linked to each other and share the
    same ``kept`` value. Other columns pass through, and empty input gives an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and n_probes >= 1):
        raise ValueError(
            "min_cosine must lie in (0, 1], recall in (0, 1), and n_probes must be at least 1"
        )
    vector_col = col(vector)
    is_valid = isnotnull(key) & has_direction(vector_col)
    digest = when(
        is_valid,
        struct(
            *(xxhash64(lit(half), vector_col).alias(half) for half in ("low", "high"))
        ),
    )
    packed_df = pack_columns(vectors, id=col(key), digest=digest, vector=vector_col)
    by_vector = packed_df.filter("digest IS NOT NULL").groupBy("digest", "vector")
    nodes = materialize_with_row_ids(
        by_vector.agg(expr("min(id) AS first_id"), expr("count(*) AS n_copies"))
    )
    nodes = nodes.withColumnRenamed("row_id", "node").withColumn(
        "lot", F.hash("digest")
    )

    dimension_counts = (
        nodes.groupBy(size("vector")).agg(count("*"), F.sum("n_copies")).collect()
    )
    dimensions, n_nodes, n_rows = (
        zip(*dimension_counts) if dimension_counts else ((), (), ())
    )
    bucket_bits = bucket_bits or max(
        _MIN_BUCKET_BITS, ceil(log2(1 + sum(n_nodes) / _NODES_PER_BUCKET))
    )
    hashers = {
        width: CrossPolytope.reaching(
            recall, min_cosine, width, bucket_bits, n_probes, seed
        )
        for width in set(map(padded_width, dimensions))
    }
    members = _assign_cores(
        _find_candidate_groups(nodes, hashers, max_sketch_distance(min_cosine)),
        nodes,
        min_cosine,
    )
    verified_df = _tiles(members).mapInArrow(
        partial(_verify_candidates, min_cosine), "node long, n_links long, partner long"
    )
    components_df = _assign_components(
        nodes, scratch_table(verified_df.unionByName(_build_core_edges(members)))
    )

    result_df = skew_join(
        packed_df.drop("vector"),
        components_df,
        ["digest"],
        hot=_find_hot_digests(nodes, sum(n_rows)),
        salt="id",
    )
    result_df = result_df.selectExpr(
        "row",
        "id",
        "zeroifnull(n_links) AS n_links",
        "nvl(component_id, id) AS component_id",
    )
    return unpack_columns(
        result_df.selectExpr("*", "id <=> component_id AS kept"),
        "n_links",
        "component_id",
        "kept",
    )


def drop_duplicate_embeddings(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", **options
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps with these options, with their columns unchanged."""
    return unpack_columns(
        find_duplicate_groups(
            pack_columns(vectors, vec_id=col(key), embedding=col(vector)), **options
        ).filter("kept")
    )


def _find_hot_digests(nodes: DataFrame, n_rows: int) -> list[int]:
    """Return hot key hashes like `find_hot_keys`, using the precomputed duplicate counts.

    These cover the null digest and the duplicated vectors (at most 100) that each account for at least 1% of the rows.
    """
    hot_digests_df = nodes.filter(
        f"n_copies > 1 AND 100 * n_copies >= {n_rows}"
    ).select(xxhash64("digest"))
    return [_NULL_HASH, *(key_hash for (key_hash,) in hot_digests_df.collect())]


def _find_candidate_groups(
    nodes: DataFrame, hashers: Mapping[int, CrossPolytope], tolerance: int
) -> DataFrame:
    """Return (node, circles, leader) for each node with candidates. ``leader`` is its group with the lowest ``lot``."""

    def build_bucket_entries(nodes_df: DataFrame) -> DataFrame:
        schema = ", ".join(map(" ".join, _BUCKET_ENTRY_FIELDS.items()))
        return nodes_df.select("lot", "node", "vector").mapInArrow(
            partial(_hash_to_buckets, hashers), schema
        )

    hot_buckets_df = (
        build_bucket_entries(nodes.filter(f"lot < {_LOW_LOTS}"))
        .groupBy("bucket")
        .agg(
            expr("min(struct(lot, node AS circle)) AS first"), expr("count(*) AS n_low")
        )
        .filter(f"n_low >= {_CROWDED_FROM}")
        .select("bucket", "first.*")
    )
    entries_df = skew_join(
        build_bucket_entries(nodes),
        scratch_table(hot_buckets_df).toDF("bucket", "crowd_lot", "crowd"),
        ["bucket"],
    )
    # A hot bucket is treated as one group. Its entries need not be co-located, so partition them by node instead.
    rekeyed_df = entries_df.withColumns(
        {
            "bucket": expr("IF(crowd IS NULL, bucket, xxhash64(node))"),
            "is_home": expr("is_home AND crowd IS NULL"),
            "lot": coalesce("crowd_lot", "lot"),
        }
    )
    # Spark only uses radix sort for a single numeric key, so sorting within a bucket is left to `_split_buckets`.
    partitioned_df = (
        rekeyed_df.drop("crowd_lot")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    memberships_df = partitioned_df.mapInArrow(
        partial(_split_buckets, tolerance), "node long, lot int, circle long"
    )
    return memberships_df.groupBy("node").agg(
        expr("collect_set(circle) AS circles"),
        expr("min(struct(lot, circle)).circle AS leader"),
    )


def _hash_to_buckets(
    hashers: Mapping[int, CrossPolytope], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique().to_pylist():
            dimension_batch, hasher = (
                batch.filter(pc.equal(dimensions, dimension)),
                hashers[padded_width(dimension)],
            )
            dimension_salt = (np.uint64([dimension]) * HASH_MULTIPLIER).view(np.int64)
            chunk_size = ceil(_COMPONENTS_AT_ONCE / hasher.width)
            for chunk in (
                dimension_batch[start : start + chunk_size]
                for start in range(0, len(dimension_batch), chunk_size)
            ):
                vectors = rescale_rows(to_matrix(chunk["vector"]))
                buckets = hasher.buckets(vectors).T
                row_indices, probes, _ = np.nonzero(buckets >= 0)
                node_columns = [
                    chunk["lot"].to_numpy(),
                    chunk["node"].to_numpy(),
                    *hasher.sketches(vectors),
                ]
                columns = [
                    buckets[buckets >= 0] ^ dimension_salt,
                    probes == 0,
                    *(values[row_indices] for values in node_columns),
                ]
                yield pa.record_batch(columns, list(_BUCKET_ENTRY_FIELDS))


def _split_buckets(
    tolerance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each bucket into candidate groups by comparing each first-probe entry's sketch with all the others."""
    for batch, offsets in rebatch_by_key(batches, "bucket"):
        entries = batch.sort_by(
            [(name, "ascending") for name in ("bucket", "lot", "node")]
        )
        sketches = [
            entries[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS
        ]
        home_indices = np.flatnonzero(entries["is_home"])
        buckets = np.searchsorted(offsets, home_indices, side="right") - 1
        starts = offsets[buckets]
        sizes = np.diff(offsets)[buckets]
        edges = []
        for chunk in np.split(
            np.arange(len(home_indices)),
            np.flatnonzero(np.diff(sizes.cumsum() // _PAIRS_AT_ONCE)) + 1,
        ):
            left = home_indices[chunk].repeat(sizes[chunk])
            right = np.arange(len(left)) + (
                starts[chunk] - lengths_to_offsets(sizes[chunk])[:-1]
            ).repeat(sizes[chunk])
            is_similar = (
                sum(np.bitwise_count(words[left] ^ words[right]) for words in sketches)
                <= tolerance
            )
            edges.append(
                contract_to_stars(
                    np.stack([left, right])[:, is_similar & (left != right)]
                )
            )
        member_indices, root_indices = contract_to_stars(np.hstack(edges))
        member_indices, root_indices = (
            np.append(indices, np.unique(root_indices))
            for indices in (member_indices, root_indices)
        )
        columns = [
            entries["node"].take(member_indices),
            entries["lot"].take(root_indices),
            entries["node"].take(root_indices),
        ]
        yield pa.record_batch(columns, ["node", "lot", "circle"])
        yield pa.record_batch(
            entries.select(["node", "lot", "crowd"]).drop_null().columns,
            ["node", "lot", "circle"],
        )


def _assign_cores(
    groups_df: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Join group members to their vectors and set ``core`` to their leader if it is within half the threshold angle."""

    @arrow_udf("boolean")
    def is_within_half_angle(
        node_vectors: pa.Array, leader_vectors: pa.Array
    ) -> pa.Array:
        dimensions = pc.list_value_length(node_vectors).to_numpy()
        cosines = np.zeros(len(node_vectors))
        for dimension in np.unique(dimensions):
            if (
                dimension_mask := (dimensions == dimension)
                & (pc.list_value_length(leader_vectors).to_numpy() == dimension)
            ).any():
                left, right = (
                    rescale_rows(to_matrix(side.filter(dimension_mask)))
                    for side in (node_vectors, leader_vectors)
                )
                cosines[dimension_mask] = np.vecdot(left, right) / np.sqrt(
                    np.vecdot(left, left) * np.vecdot(right, right)
                )
        return pa.array(cosines >= sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE)

    groups_df = scratch_table(groups_df)
    leaders_df = nodes.selectExpr("node AS leader", "vector AS centre")
    leaders_df = leaders_df.join(
        groups_df.select("leader").distinct(), "leader", "left_semi"
    )
    joined_df = skew_join(
        groups_df.join(nodes, "node"),
        leaders_df,
        ["leader"],
        hot=find_hot_keys(groups_df, ["leader"]),
        salt="node",
    )
    core = when(is_within_half_angle("vector", "centre"), col("leader")).alias("core")
    return scratch_table(
        joined_df.select("node", "n_copies", "vector", "circles", core)
    )


def _build_core_edges(members: DataFrame) -> DataFrame:
    """Return (node, n_links, partner) for the edges within each core."""
    core_members_df = members.filter("core IS NOT NULL").select(
        "node", "n_copies", "core"
    )
    core_sizes_df = core_members_df.groupBy("core").agg(expr("sum(n_copies) AS n_rows"))
    return skew_join(core_members_df, core_sizes_df, ["core"]).selectExpr(
        "node", "n_rows - n_copies AS n_links", "core AS partner"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to comparison tiles, partitioned and sorted by ``tile``.

    Each candidate group is hashed into stripes, and a tile holds one stripe on each ``side``. The stripes of a group's
    largest core are paired with all other stripes, but not with each other. A stripe paired with itself has side 0.
    """
    memberships_df = members.selectExpr("*", "explode(circles) AS circle")
    stripe_rows = min(
        max(members.count() // get_shuffle_partitions(members), _MIN_STRIPE),
        _MAX_STRIPE,
    )
    stripe_counts_df = (
        memberships_df.groupBy("circle", "core")
        .count()
        .groupBy("circle")
        .agg(
            expr("sum(count) AS n_seats"),
            expr("max(struct(IF(core IS NULL, 0, count) AS size, core)) AS main"),
        )
        .filter(f"n_seats > {stripe_rows}")
        .selectExpr(
            "circle",
            "main.core AS main_core",
            f"int(ceil((n_seats - main.size) / {stripe_rows})) AS n_outer",
            f"int(ceil(main.size / {stripe_rows})) AS n_inner",
        )
    )
    joined_df = skew_join(
        memberships_df, scratch_table(stripe_counts_df), ["circle"]
    ).fillna({"n_outer": 1, "n_inner": 0})
    stripe_pairs_df = joined_df.filter("n_outer > 0").selectExpr(
        *memberships_df.columns,
        "IF(core = main_core, n_outer + pmod(hash(node), n_inner), pmod(hash(node), n_outer)) AS own",
        "explode(sequence(0, n_outer - 1 + IF(core = main_core, 0, n_inner))) AS other",
    )
    tiled_df = stripe_pairs_df.selectExpr(
        "xxhash64(circle, size(vector), least(own, other), greatest(own, other)) AS tile",
        "int(sign(own - other)) AS side",
        "filter(circles, earlier -> earlier < circle) AS earlier_circles",
        "nvl(core, ~node) AS core",
        *("node", "n_copies", "vector"),
    )
    return tiled_df.repartition("tile").sortWithinPartitions("tile", "side")


def _verify_candidates(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node with edges in a tile, yield its number of linked rows and a partner in the same component."""
    for batch, offsets in rebatch_by_key(batches, "tile"):
        sides, cores, nodes, n_copies = (
            batch[name].to_numpy() for name in ("side", "core", "node", "n_copies")
        )
        n_links = np.zeros(len(batch), np.int64)
        partners = np.arange(len(batch))
        for start, end in pairwise(offsets):
            n_left = np.searchsorted(sides[start:end], 1)
            left = slice(start, start + n_left)
            right = slice(start + n_left if sides[start] else start, end)
            if not (is_cross_core := cores[left, None] != cores[right]).any():
                continue
            is_edge = is_cross_core & _new_edge_mask(
                batch[left], batch[right], min_cosine
            )
            is_edge = is_edge if sides[start] else np.triu(is_edge)
            n_links[left] += is_edge @ n_copies[right]
            n_links[right] += n_copies[left] @ is_edge
            member_indices, root_indices = contract_to_stars(
                np.add(np.nonzero(is_edge), [[left.start], [right.start]])
            )
            partners[member_indices] = root_indices
        yield pa.record_batch(
            [nodes, n_links, nodes[partners]], ["node", "n_links", "partner"]
        ).filter(n_links > 0)


def _new_edge_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, min_cosine: float
) -> np.ndarray:
    """Return a [left, right] mask of the pairs that reach ``min_cosine`` and share no earlier candidate group."""
    left_matrix, right_matrix = (
        rescale_rows(to_matrix(side["vector"])) for side in (left, right)
    )
    is_edge = (
        left_matrix
        @ right_matrix.T
        / np.sqrt(
            np.outer(
                np.vecdot(left_matrix, left_matrix),
                np.vecdot(right_matrix, right_matrix),
            )
        )
        >= min_cosine
    )
    earlier_groups = [side["earlier_circles"] for side in (left, right)]
    group_ids = [lists.flatten().to_numpy() for lists in earlier_groups]
    row_indices = [lists.value_parent_indices().to_numpy() for lists in earlier_groups]
    for group_id in np.intersect1d(*group_ids):
        is_edge[
            np.ix_(
                row_indices[0][group_ids[0] == group_id],
                row_indices[1][group_ids[1] == group_id],
            )
        ] = False
    return is_edge


def _assign_components(nodes: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for the nodes that have exact duplicates or edges."""
    edges_df = matches_df.filter("node != partner").selectExpr(
        "greatest(node, partner) high", "least(node, partner) low"
    )
    link_counts_df = matches_df.groupBy("node").agg(expr("sum(n_links) AS n_links"))
    linked_df = scratch_table(
        nodes.select("node", "digest", "first_id", "n_copies")
        .join(link_counts_df, "node", "left")
        .join(find_connected_components(edges_df), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "zeroifnull(n_links) + n_copies - 1 AS n_links",
            "nvl(root, node) AS root",
        )
        .filter("n_links > 0")
    )
    component_ids_df = linked_df.groupBy("root").agg(
        expr("min(first_id) AS component_id")
    )
    return scratch_table(
        skew_join(linked_df, component_ids_df, ["root"]).select(
            "digest", "n_links", "component_id"
        )
    )
