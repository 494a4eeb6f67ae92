from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from gleanery.llm.anchor_tree import TreeSearch, build_spanning_tree
from gleanery.llm.hard_negatives import mine_hard_negatives
from gleanery.llm.jobs import hard_negatives
from gleanery.sql import load_query
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, get_data_dir, create_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"


def reference_triples(
    rows: list[tuple], anchor_modulus: int, percents=(80, 100)
) -> list[tuple]:
    valid_rows = [
        (key, [floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    ]
    triples = []
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if anchor_id % anchor_modulus:
            continue
        candidates = (
            row
            for row in valid_rows[:i] + valid_rows[i + 1 :]
            if len(row[1]) == len(anchor)
        )
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), key, label)
            for key, vector, label in candidates
        ]
        ranked = sorted(
            (row for row in scored if -(2**63) <= row[0] < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and percents[0] * pos_score <= 100 * row[0] <= percents[1] * pos_score
            ]
            triples += [
                (anchor_id, positive_id, n, key, pos_score, score)
                for n, (score, key, _) in enumerate(negatives[:5], 1)
            ]
    return triples


def generate_clustered_vectors(n_rows: int, spread: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, 16))[
        rng.integers(12, size=n_rows)
    ] + spread * rng.normal(size=(n_rows, 16))


def test_job_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    assert_matches_sql(
        hard_negatives(spark, data_dir), data_dir, load_query("hard_negatives")
    )


@pytest.mark.parametrize("percents", [(80, 100), (33, 95)])
def test_skewed_vectors_and_labels_match_reference_across_blocks_and_slabs(percents):
    vectors = generate_clustered_vectors(900, 0.1, seed=1)
    vectors[::3] = vectors[0]
    labels = np.random.default_rng(2).choice(list("aaabcdef"), 900)
    rows = list(zip(range(-450, 450), vectors.tolist(), labels.tolist()))
    options = {
        "min_percent": percents[0],
        "max_percent": percents[1],
        "block_anchors": 30,
        "slab_components": 3000,
    }
    result = mine_hard_negatives(
        create_df(rows, VECTORS_SCHEMA), col("vec_id") % 7 == 0, **options
    )
    assert len(expected := reference_triples(rows, 7, percents)) > 1000
    assert_same_rows(result, expected)


def test_keeps_all_anchors_when_range_partitions_outnumber_blocks(spark, monkeypatch):
    original = type(spark.range(0)).repartitionByRange
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda df, _, *keys: original(df, 5, *keys),
    )
    rows = [
        (n, vector, "ab"[n % 2])
        for n, vector in enumerate(
            generate_clustered_vectors(120, 0.1, seed=5).tolist()
        )
    ]
    assert_same_rows(
        mine_hard_negatives(create_df(rows, VECTORS_SCHEMA), col("vec_id") % 3 == 0),
        reference_triples(rows, 3),
    )


def test_builds_minimum_spanning_tree_in_topological_order():
    points = np.random.default_rng(3).permutation(np.arange(40.0) ** 2)[:, None]
    order, parents = build_spanning_tree(points)
    assert (
        sorted(order) == list(range(40))
        and parents[0] == -1
        and all(parents < np.arange(40))
    )
    assert np.abs(points[order][1:] - points[order][parents[1:]]).sum() == 39**2


def test_tree_search_is_exact_and_rescores_few_candidates_for_nearby_anchors():
    candidates = np.floor(256 * generate_clustered_vectors(5000, 0.02, seed=4))
    order, parents = build_spanning_tree(candidates[:400])
    anchors = candidates[order]
    search = TreeSearch(anchors, parents.tolist(), candidates)
    for i, scores in enumerate((anchors @ candidates.T).astype(int)):
        low = int(0.8 * scores.max())
        high = int(0.99 * scores.max())
        ((rows, top_scores),) = search.visit(i, np.ones(5000, bool), [(low, high)], 5)
        in_range = np.flatnonzero((scores >= low) & (scores <= high))
        assert rows.tolist() == sorted(in_range, key=lambda row: -scores[row])[
            :5
        ] and all(top_scores == scores[rows])
    assert search.n_rescored < 0.25 * 400 * 5000


def test_handles_invalid_rows_ties_duplicates_and_extreme_scores():
    invalid = [
        (20, None, "a"),
        (30, [1, None], "a"),
        (40, [nan, 1], "b"),
        (50, [inf, 1], "b"),
        (60, [1, 1], None),
    ]
    small = [
        (0, [1, 0], "a"),
        (0, [1, 0], "a"),
        (1, [5, 0], "a"),
        (2, [-1, 0], "a"),
        (3, [0, 0], "a"),
    ]
    boundary = [
        (4, [4, 0], "b"),
        (5, [3.999, 0], "b"),
        (6, [5, 9], "b"),
        (7, [0, 0], "c"),
        (8, [-0.9, 0], "b"),
    ]
    large = [
        (10, [2.0**20, 1, 0], "a"),
        (11, [2.0**26, 2, 0], "a"),
        (12, [2.0**26, 1, 1e300], "b"),
    ]
    large += [(13, [2.0**26, 2.004, 0], "b"), (14, [1e30, 0, 0], "a")]
    rows = [
        *invalid,
        (None, [1, 0], "b"),
        *small,
        *boundary,
        *large,
        (70, [], "a"),
        (71, [], "a"),
        (72, [], "b"),
    ]
    df = with_clashing_columns(
        create_df(rows, VECTORS_SCHEMA).withColumnRenamed("label", "topic")
    )
    df = df.selectExpr("*", "1 AS id", "2 AS is_anchor", "3 AS block")
    assert {0, 10, 70} == {triple[0] for triple in reference_triples(rows, 10)}
    assert_same_rows(
        mine_hard_negatives(df, col("vec_id") % 10 == 0, label="topic"),
        reference_triples(rows, 10),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1], "a"), (2, [1], "b")], [(0, [1], "a"), (1, [1], "a")]]
)
def test_returns_no_rows_for_empty_input_no_anchors_or_single_label(rows):
    assert (
        mine_hard_negatives(
            create_df(rows, VECTORS_SCHEMA), col("vec_id") == 0
        ).collect()
        == []
    )
