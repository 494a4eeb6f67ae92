from itertools import product
from math import inf, isfinite, nan

import numpy as np
import pytest

from gleanery.llm import embedding_duplicates
from gleanery.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    sample_pairs_at_cosine,
    max_sketch_distance,
)
from gleanery.llm.embedding_duplicates import (
    drop_duplicate_embeddings,
    find_duplicate_groups,
)
from gleanery.llm.jobs import embedding_groups
from gleanery.llm.vectors import has_direction
from tests.llm.support import (
    assert_clashing_columns_kept,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    evaluate_column_function,
    create_df,
    settings,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def reference_duplicate_groups(
    vectors: np.ndarray, min_cosine: float = 0.9
) -> list[tuple]:
    """Compute duplicate groups by brute force, using each vector's index as its ID."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        len(vectors)
    )
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return [
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels.tolist())
    ]


def run_duplicate_groups(vectors: np.ndarray, **options):
    return find_duplicate_groups(
        create_df(list(enumerate(vectors.tolist())), VECTORS_SCHEMA), **options
    ).select(*RESULT_COLUMNS)


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tile DataFrames built for candidate verification during the test."""
    captured = []
    original = embedding_duplicates._tiles
    monkeypatch.setattr(
        embedding_duplicates,
        "_tiles",
        lambda members: captured.append(original(members)) or captured[-1],
    )
    return captured


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(64)]
                for row in range(64)
            ]
        )
        / 8
    )
    columns = np.random.default_rng(1).normal(size=(64, 5))
    assert hadamard_transform(columns.copy()) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize(
    "dimension, width, bucket_bits", [(64, 64, 18), (5, 64, 18), (100, 128, 28)]
)
def test_lsh_reaches_target_recall_at_threshold(dimension, width, bucket_bits):
    hasher = CrossPolytope.reaching(0.99, 0.9, width, bucket_bits, 8, seed=0)
    pairs = sample_pairs_at_cosine(0.9, 3000, dimension, seed=5)
    left, right = map(hasher.buckets, pairs)
    assert ((left == right[:, :1]) | (right == left[:, :1])).any(
        axis=(0, 1)
    ).mean() >= 0.985
    assert (
        hasher.n_tables * 2
        < CrossPolytope.reaching(0.99, 0.9, width, bucket_bits, 1, seed=0).n_tables
    )
    hamming_distances = np.bitwise_count(
        np.bitwise_xor(*map(hasher.sketches, pairs)).view(np.uint64)
    ).sum(axis=0)
    assert hamming_distances.max() <= max_sketch_distance(0.9)


def test_clusters_chains_and_duplicates_match_brute_force():
    rng = np.random.default_rng(2)
    cluster_specs = [
        (2, 0.1),
        (3, 0.3),
        (40, 0.33),
        (300, 0.3),
        (300, 0.16),
        (200, 0.0),
    ] + [(2, 0.33)] * 100
    clusters = [
        rng.normal(size=48) + spread * rng.normal(size=(size, 48))
        for size, spread in cluster_specs
    ]
    angles = np.arange(12)[:, None] * 0.4
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    vectors = rng.permutation(
        np.vstack([*clusters, chain, 7 * chain[:3], rng.normal(size=(500, 48))])
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 333}):
        assert_same_rows(
            run_duplicate_groups(vectors, recall=0.999999),
            reference_duplicate_groups(vectors),
        )


def test_no_false_positives_and_high_recall_near_threshold():
    vectors = np.vstack(
        [
            *sample_pairs_at_cosine(0.9 + 1e-9, 1000, 64, seed=3),
            *sample_pairs_at_cosine(0.9 - 1e-9, 1000, 64, seed=4),
        ]
    )
    linked_ids = [
        row.vec_id
        for row in run_duplicate_groups(vectors).filter("n_links > 0").collect()
    ]
    assert max(linked_ids) < 2000 and len(linked_ids) >= 1990


def test_large_dense_cluster_is_counted_without_all_pairs_comparison(tiles):
    rng = np.random.default_rng(6)
    dense_cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(10_000, 64))
    result = run_duplicate_groups(
        np.vstack([rng.normal(size=(20_000, 64)), dense_cluster])
    ).filter("n_links > 0")
    assert_same_rows(
        result, [(n, 9_999, 20_000, n == 20_000) for n in range(20_000, 30_000)]
    )
    tile_sizes = (
        tiles[0]
        .groupBy("tile", "side")
        .count()
        .groupBy("tile")
        .agg({"count": "collect_list"})
        .collect()
    )
    assert sum(counts[0] * counts[-1] for _, counts in tile_sizes) < 10_000**2 / 20


def test_diffuse_cluster_is_split_into_small_tiles(tiles, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_MAX_STRIPE", 200)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=32) + 0.2 * rng.normal(size=(2500, 32))
    assert_same_rows(run_duplicate_groups(vectors), reference_duplicate_groups(vectors))
    assert tiles[0].groupBy("tile").count().agg({"count": "max"}).first()[0] < 500


def test_handles_invalid_rows_duplicates_extreme_magnitudes_and_mixed_dimensions():
    invalid = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, nan]),
        (15, [inf, 1]),
        (None, [1, 1]),
    ]
    collinear = [
        (5, [1, 1]),
        (4, [1e300, 1e300]),
        (4, [1e300, 1e300]),
        (6, [1e-320, 1e-320]),
    ]
    # Vectors 1 and 2 have a cosine similarity of exactly 0.9.
    df = create_df(
        [
            *invalid,
            *invalid[:3],
            *collinear,
            (1, [3, 1, 0]),
            (2, [3, 0, 1]),
            (3, [-1, -1]),
        ],
        VECTORS_SCHEMA,
    )
    result = find_duplicate_groups(
        with_clashing_columns(df).selectExpr("*", "1 AS kept", "2 AS id", "3 AS digest")
    )
    expected = [(key, 0, key, True) for key, _ in invalid + invalid[:3]] + [
        (key, 3, 4, key == 4) for key, _ in collinear
    ]
    assert_same_rows(
        result.select(*RESULT_COLUMNS),
        [*expected, (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )
    assert_clashing_columns_kept(result.filter("id = 2 AND digest = 3").collect())


def test_exact_duplicates_and_invalid_rows_are_spread_across_partitions():
    rows = [(n, [[1.0, 2.0], None][n % 2]) for n in range(4000)]
    result = find_duplicate_groups(create_df(rows, VECTORS_SCHEMA)).selectExpr(
        "spark_partition_id() AS task", *RESULT_COLUMNS
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings({**no_aqe_or_broadcast, "spark.sql.shuffle.partitions": 16}):
        actual = result.collect()
    expected = [(n, 0, n, True) if n % 2 else (n, 1999, 0, n == 0) for n in range(4000)]
    assert sorted(row[1:] for row in actual) == expected
    assert all(
        len({row.task for row in actual if row.n_links == n_links}) > 3
        for n_links in (0, 1999)
    )


@pytest.mark.parametrize("kind", ["FLOAT", "DOUBLE"])
def test_has_direction_requires_finite_nonzero_vector(kind):
    vectors = [
        list(vec)
        for size in range(4)
        for vec in product([None, nan, inf, -inf, 0, -0.0, -2, 3], repeat=size)
    ]
    expected = [
        any(vec) and all(x is not None and isfinite(x) for x in vec) for vec in vectors
    ]
    assert evaluate_column_function(
        has_direction, [None, *vectors], f"ARRAY<{kind}>"
    ) == [False, *expected]


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns():
    rows = [("b", [1, 0], False), ("a", [1, 0.1], False), ("c", [0, 1], False)]
    df = create_df(rows, "name STRING, values ARRAY<DOUBLE>, kept BOOLEAN")
    assert_same_rows(drop_duplicate_embeddings(df, "name", "values"), rows[1:])


def test_empty_input_returns_no_rows():
    assert find_duplicate_groups(create_df([], VECTORS_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark):
    vectors = np.array(
        [
            vector
            for (vector,) in query_supplied_tables(
                "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    assert_same_rows(
        embedding_groups(spark, get_data_dir("sf0.01")),
        reference_duplicate_groups(vectors),
    )
