from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from gleanery.llm.components import EDGE_SCHEMA, find_connected_components
from gleanery.llm.jobs import simhash_groups
from gleanery.llm.pigeonhole import allocate_thresholds, find_hamming_edges, fit_layout
from gleanery.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from gleanery.sources.folders import scratch_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    collect_sorted,
    make_documents,
    generate_prose,
    query_supplied_tables,
    with_clashing_columns,
)
from tests.support import (
    get_data_dir,
    evaluate_column_function,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    groups = np.arange(len(fingerprints))
    while not np.array_equal(
        updated_groups := np.where(adjacency, groups, len(fingerprints)).min(axis=1),
        groups,
    ):
        groups = updated_groups
    return groups


def create_fingerprint_table(fingerprints: np.ndarray):
    return scratch_table(
        create_df(
            [(value,) for value in fingerprints.tolist()], "fingerprint BIGINT"
        ).repartition(3)
    )


def test_job_matches_all_pairs_reference(spark):
    ids, texts = zip(
        *query_supplied_tables("SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    groups = compute_reference_groups(np.array(fingerprints, np.uint64), 4)
    expected = [
        (doc_id, f"{value:016x}", ids[group])
        for doc_id, value, group in zip(ids, fingerprints, groups)
    ]
    assert collect_sorted(simhash_groups(spark, get_data_dir("sf0.01"))) == expected
    assert len(set(groups)) < len(set(fingerprints))


def test_fingerprints_match_reference_for_edge_case_and_long_texts():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A b c d e", "la " * 70_000 + "end"]
    assert [
        value % 2**64 for value in evaluate_column_function(fingerprint, texts)
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "distance, n_parts, tile",
    [(4, None, 16), (4, 3, 1024), (3, 2, 16), (6, 9, 64), (0, None, 16)],
)
def test_components_match_reference_across_part_counts_and_tile_sizes(
    distance, n_parts, tile
):
    rng, values = Random(10), [0, 2**64 - 1, 2**63]
    for n in range(700):
        base_value = rng.choice([values[1], rng.choice(values), rng.getrandbits(64)])
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(values, np.uint64).view(np.int64))
    roots = dict(
        find_connected_components(
            find_hamming_edges(
                create_fingerprint_table(fingerprints), distance, n_parts, tile
            )
        ).collect()
    )
    assert [roots.get(value, value) for value in fingerprints.tolist()] == fingerprints[
        compute_reference_groups(fingerprints, distance)
    ].tolist()


def test_dense_cluster_yields_far_fewer_edges_than_pairs():
    fingerprints = np.unique([1 << a | 1 << b for a in range(40) for b in range(40)])
    assert find_hamming_edges(
        create_fingerprint_table(fingerprints), 4
    ).count() < 5 * len(fingerprints)


def test_correlated_bits_form_one_part_that_is_skipped_due_to_skew():
    rng = np.random.default_rng(11)
    correlated_mask = sum(1 << bit for bit in range(2, 63, 5))
    fingerprints = rng.integers(
        -(2**63), 2**63, 20_000
    ) & ~correlated_mask | correlated_mask * rng.integers(2, size=20_000)
    layout = fit_layout(create_fingerprint_table(fingerprints), 4)
    assert sorted(np.concatenate(layout.pieces[0])) == list(range(2, 63, 5))
    thresholds = allocate_thresholds(layout.costs(fingerprints))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(12).random((3, 50, 6)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, allocation].sum(),
        )


def test_connected_components_merge_long_chains_across_partitions():
    shuffled = Random(13).sample(range(1000, 1300), 300)
    pairs = [*zip(range(300), range(1, 300)), *zip(shuffled, shuffled[1:])]
    edges = create_df(
        [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    ).repartition(8)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots = dict(find_connected_components(edges).collect())
    assert roots == dict.fromkeys(range(300), 0) | dict.fromkeys(shuffled, 1000)


def test_deduplication_handles_near_duplicates_duplicate_rows_and_null_keys():
    rng = Random(14)
    text_a, text_b, text_c = (generate_prose(rng, 3000) for _ in range(3))
    rows = [
        (5, text_a),
        (4, text_a + " more"),
        (4, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    ids, texts = zip(*rows, (8, None), (7, " "))
    docs = with_clashing_columns(make_documents(texts, ids))
    expected_groups = [
        (5, 4),
        (4, 4),
        (4, 4),
        (None, 4),
        (4, 4),
        (None, None),
        (None, None),
        (8, 7),
        (7, 7),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs).drop("fingerprint")
    ) == collect_sorted_rows(expected_groups)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = drop_near_duplicates(docs)
        deduplicated_rows = result.collect()
        plan = get_final_plan(result)
    assert (
        plan.count("Exchange hashpartitioning(identity") == 2
    ), "one shuffle of the rows, one of the winners"
    assert collect_sorted_rows(
        [row[:2] for row in deduplicated_rows]
    ) == collect_sorted_rows(
        [(4, text_a + " more"), (4, text_b), (None, text_c), (7, " ")]
    )
    assert_clashing_columns_kept(deduplicated_rows)


def test_empty_table_has_no_groups():
    assert find_near_duplicate_groups(make_documents([])).isEmpty()
