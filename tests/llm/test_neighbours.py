from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from gleanery.llm.coarse_cells import TileLayout
from gleanery.llm.jobs import nearest_embeddings
from gleanery.llm.neighbours import (
    Quantiser,
    encode_bit_planes,
    build_index,
    packed_inner_products,
)
from tests.llm.support import query_supplied_tables, with_clashing_columns
from tests.support import get_data_dir, create_df, settings

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def recall(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against brute-force search, and check ranks, ordering and scores. IDs must be indices into `vectors`."""
    results_by_query = defaultdict(list)
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert list(results_by_query) == list(query_ids)
    n_hits = 0
    for query_id, rows in results_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        n_hits += len(
            {row.vec_id for row in rows} & set(np.argsort(distances, kind="stable")[:k])
        )
    return n_hits / k / len(query_ids)


def test_job_achieves_high_recall(spark):
    vectors = np.array(
        [
            vector
            for (vector,) in query_supplied_tables(
                "SELECT embedding FROM embeddings ORDER BY vec_id", "sf0.1"
            )
        ]
    )
    results = nearest_embeddings(spark, get_data_dir("sf0.1")).collect()
    assert recall(results, vectors, range(0, len(vectors), 100), 10) >= 0.98


def test_recall_holds_across_blocks_with_clusters_and_heavily_duplicated_vector():
    rng = np.random.default_rng(8)
    centres = 50 + 5 * rng.normal(size=(6, 24))
    vectors = (
        centres[rng.integers(6, size=3000)] + rng.normal(size=(3000, 24))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    index = build_index(
        create_df(list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        block_bytes=200_000,
    )
    assert (
        recall(
            index.neighbours(col("vec_id") % 5 == 0, 10).collect(),
            vectors,
            range(0, 3000, 5),
            10,
        )
        >= 0.98
    )


@pytest.mark.parametrize("batch_rows", [3, 50, 10_000])
def test_breaks_ties_by_smallest_id_regardless_of_batch_size(batch_rows):
    rows = [
        (n, [1, 2, 3] if n % 2 else [9, n, 0])
        for n in np.random.default_rng(25).permutation(400).tolist()
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        neighbours_df = build_index(create_df(rows, VECTORS_SCHEMA)).neighbours(
            col("vec_id").isin(3, 200, 399), 4
        )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [
        1,
        5,
        7,
        9,
        198,
        202,
        196,
        204,
        1,
        3,
        5,
        7,
    ]


def test_inner_product_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 64))
    queries = rng.normal(size=(50, 64))
    quantiser = Quantiser.around(vectors.mean(axis=0), 128, seed=1)
    codes, _, alignments = quantiser.encode(vectors)
    rotated_queries = quantiser.rotate(queries)[0]
    rotated_vectors = quantiser.rotate(vectors)[0]
    errors = (
        rotated_queries
        @ (2.0 * np.unpackbits(codes, axis=1) - 1).T
        / np.sqrt(128)
        / alignments
        - rotated_queries @ rotated_vectors.T
    )
    assert codes.shape == (400, 16) and abs(errors.mean()) < 0.005
    assert (
        np.abs(errors) <= 2.5 * np.sqrt((1 / alignments**2 - 1) / 127)
    ).mean() > 0.98


def test_handles_invalid_rows_ties_duplicates_and_mixed_dimensions():
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [1, nan]),
        (15, [inf, 1]),
        (None, [1, 1]),
    ]
    rows = [
        (0, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (2, [1, -2]),
        (4, [1, 1, 1]),
        *invalid_rows,
    ]
    index = build_index(with_clashing_columns(create_df(rows, VECTORS_SCHEMA)))
    neighbours_df = index.neighbours(~col("vec_id").isin(2, 3), 10)
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]
    external_queries = create_df([(0, [1, 1, 4]), (7, [5]), (8, None)], VECTORS_SCHEMA)
    assert index.search(external_queries, 1).collect() == [(0, 1, 4, 3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(1, [1, 2]), (2, [2, 1])]])
def test_returns_no_rows_without_candidates_or_queries(rows):
    assert (
        build_index(create_df(rows, VECTORS_SCHEMA))
        .neighbours(col("vec_id") == 0, 10)
        .collect()
        == []
    )


def test_packed_inner_products_match_unpacked_reference():
    rng = np.random.default_rng(31)
    quantiser = Quantiser.around(np.zeros(48), 192, seed=2)
    codes = quantiser.encode(rng.normal(size=(300, 48)))[0]
    rotated_queries = quantiser.rotate(rng.normal(size=(40, 48)))[0]
    planes, steps = encode_bit_planes(rotated_queries)
    quantised_queries = (np.floor(rotated_queries / steps) + 0.5) * steps
    expected = (
        quantised_queries @ (2.0 * np.unpackbits(codes, axis=1) - 1).T / np.sqrt(192)
    )
    assert packed_inner_products(
        planes, steps, codes.view(np.uint64).T
    ) == pytest.approx(expected, abs=1e-5)


def test_query_visits_each_tile_of_probed_cells_once():
    rng = np.random.default_rng(32)
    cell_sizes = np.array([0, 3, 1, 0, 40, 2, 2, 7, 0])
    is_probed = rng.random((60, 9)) < 0.4
    expected = {
        (query, position // 5)
        for query in range(60)
        for position, cell in enumerate(np.arange(9).repeat(cell_sizes))
        if is_probed[query, cell]
    }
    assert list(zip(*TileLayout(cell_sizes, 5).visits(is_probed))) == sorted(expected)


@pytest.mark.parametrize(
    "spread, target, fewest, most",
    [(4, 0.99, 0, 0.2), (0, 0.95, 0.3, 0.95), (4, 1, 1, 1)],
)
def test_probe_count_is_tuned_to_target_recall(spread, target, fewest, most):
    rng = np.random.default_rng(33)
    centres = spread * rng.normal(size=(200, 16))
    vectors = (
        centres[rng.integers(200, size=8000)] + rng.normal(size=(8000, 16))
    ).astype(np.float32)
    index = build_index(
        create_df(list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        recall=target,
        n_trials=100,
    )
    queries = index.table.filter("vec_id % 10 = 0").withColumn("own_row", col("row_id"))
    assert fewest <= index.probes_needed(queries, 16, 10) / len(index.cells[16]) <= most
    results = index.neighbours(col("vec_id") % 10 == 0, 10).collect()
    assert recall(results, vectors, range(0, 8000, 10), 10) >= target - 0.02
