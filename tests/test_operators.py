"""Test the generic operators against brute-force reference implementations on random data with one hot key."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import expr, trim, upper

from gleanery.operators.depths import compute_shortest_depths
from gleanery.operators.graphs import connected_components, resolve_terminal_nodes
from gleanery.operators.keyed import find_hot_keys, skew_join
from gleanery.operators.quantiles import compute_exact_quantiles
from gleanery.operators.sequences import (
    SequenceSpec,
    get_change_points,
    build_slice_id_sql,
    with_previous_row,
    with_run_number,
)
from gleanery.operators.similarity import find_pairs_within_two_edits
from gleanery.operators.sketches import (
    build_bloom_filter,
    find_frequent_values,
    with_bloom_test,
)
from gleanery.operators.stages import (
    filter_accepted,
    apply_stages,
    make_cleaning_stage,
    make_optional_columns_stage,
    filter_rejected,
    make_validation_stage,
)
from gleanery.operators.tables import split_tables, union_sources
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings


@examples(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("hhhab"), st.sampled_from([1, 1, 2, None])),
        min_size=30,
    ),
    st.integers(1, 9),
)
def test_chunked_windows_match_sequential_scan_per_key(pairs, chunk_width):
    rows = [(key, time - 15, value) for time, (key, value) in enumerate(pairs)]
    last_by_key = {}
    run_counts = Counter()
    expected_previous = []
    expected_changes = []
    expected_runs = []
    for key, time, value in rows:
        expected_previous.append((key, time, value, last_by_key.get(key)))
        if last_by_key.get(key) != {"value": value}:
            run_counts[key] += 1
            expected_changes.append((key, time, value))
        expected_runs.append((key, time, value, run_counts[key]))
        last_by_key[key] = {"value": value}
    df = create_df(rows, "key STRING, time INT, value INT")
    sequence_spec = SequenceSpec("key", ["time"], f"time DIV {chunk_width}")
    assert_same_rows(with_previous_row(df, sequence_spec, ["value"]), expected_previous)
    assert_same_rows(get_change_points(df, sequence_spec, "value"), expected_changes)
    assert_same_rows(with_run_number(df, sequence_spec, "value", "run"), expected_runs)


@pytest.mark.parametrize("step", [1, 10**14])
def test_slices_are_balanced_for_dense_sparse_and_extreme_positions(spark, step):
    df = spark.range(-5_000 * step, 5_000 * step, step).union(
        create_df([(-(2**63),), (2**63 - 1,)], "id BIGINT")
    )
    slice_sizes = [
        count
        for _, count in df.groupBy(expr(build_slice_id_sql(df, "id"))).count().collect()
    ]
    assert 30 < len(slice_sizes) < 200
    assert max(slice_sizes) < 400


def test_exact_quantiles_match_numpy():
    rng = random.Random(2)
    groups = {
        "hot": [
            rng.choice([rng.gauss(0, 900), 1800.0, 1800 + rng.random()])
            for _ in range(2_000)
        ],
        None: [-(2.0**62), 0.0, 1e-9, 2.0**62],
        "one": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("one", None),
        ("none", None),
    ]
    quantiles = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    result_df = compute_exact_quantiles(
        create_df(rows, "key STRING, value DOUBLE"),
        ["key"],
        "value",
        quantiles,
        {"up": "int(value > 0)"},
    )
    expected = [
        (
            key,
            len(values),
            sum(value > 0 for value in values),
            *np.quantile(values, list(quantiles.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def compute_reference_depths(root, edges) -> dict:
    depths = {root: 0}
    for depth in itertools.count(1):
        frontier = {
            target
            for source, target in edges
            if source in depths and target not in depths
        }
        if not frontier:
            return depths
        depths |= dict.fromkeys(frontier, depth)


def test_paths_resolve_to_terminal_node_or_null_on_cycle():
    chain = [(node, node + 1) for node in range(70)]
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 103),
        (110, 110),
    ]
    result_df = resolve_terminal_nodes(
        create_df(chain + cyclic_edges, "source BIGINT, target BIGINT")
    )
    assert_same_rows(
        result_df,
        [(node, 70, 70 - node) for node, _ in chain]
        + [(node, None, None) for node, _ in cyclic_edges],
    )


def test_connected_components_match_flood_fill():
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *((200, node) for node in range(100, 130)),
        (300, 300),
    ]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {
        node: min(compute_reference_depths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    result_df = connected_components(create_df(edges, "source BIGINT, target BIGINT"))
    assert_same_rows(
        result_df,
        [
            (node, component)
            for node, component in component_by_node.items()
            if node != component
        ],
    )


@pytest.mark.parametrize(
    "left, right", [("INT", "BIGINT"), ("BIGINT", "INT"), ("INT", "DOUBLE")]
)
def test_skew_join_coerces_key_types_like_a_regular_join(left, right):
    df = create_df([(1,), (1,), (2,)], f"key {left}")
    lookup_df = create_df(
        [(1, "one"), (7 if right == "INT" else 2**40, "far")],
        f"key {right}, name STRING",
    )
    for hot_keys in ((), find_hot_keys(df, ["key"])):
        assert (
            collect_sorted_rows(skew_join(df, lookup_df, ["key"], "inner", hot_keys))
            == [(1, "one")] * 2
        )


def test_depths_match_breadth_first_search():
    graphs = {
        1: [
            *itertools.pairwise(range(60)),
            (5, 5),
            (9, 30),
            (40, 2),
            (59, 50),
            (70, 0),
        ],
        2: [(0, 1), (1, 0)],
        3: [],
    }
    roots = [(1, 0), (1, 0), (1, 45), (2, 0), (3, 7)]
    edges = [
        (graph, *edge)
        for graph, graph_edges in graphs.items()
        for edge in graph_edges * 2
    ] + [(4, 0, 1)]
    result_df = compute_shortest_depths(
        create_df(roots, "graph INT, root BIGINT"),
        create_df(edges, "graph INT, source BIGINT, target BIGINT"),
    )
    expected = [
        (graph, root, *node_depth)
        for graph, root in set(roots)
        for node_depth in compute_reference_depths(root, graphs[graph]).items()
    ]
    assert_same_rows(result_df, expected)


def test_depths_with_branches_cycles_and_multiple_roots():
    rng = random.Random(8)
    graphs = {
        graph_id: [(rng.randrange(14), rng.randrange(14)) for _ in range(8 + graph_id)]
        for graph_id in range(20)
    }
    # An unreachable cycle with an outgoing path into the root's chain.
    graphs[20] = [
        (0, 1),
        (1, 2),
        (2, 3),
        (20, 21),
        (21, 22),
        (22, 20),
        (21, 23),
        (23, 2),
    ]
    # Every node in this chain has an extra incoming edge.
    graphs[21] = [
        *itertools.pairwise(range(40)),
        *((100 + node, node) for node in range(40)),
    ]
    roots = list(itertools.product(graphs, (0, 5)))
    edges = [
        (graph, *edge) for graph, graph_edges in graphs.items() for edge in graph_edges
    ]
    result_df = compute_shortest_depths(
        create_df(roots, "graph INT, root INT"),
        create_df(edges, "graph INT, source INT, target INT"),
    )
    expected = [
        (graph, root, *node_depth)
        for graph, root in roots
        for node_depth in compute_reference_depths(root, graphs[graph]).items()
    ]
    assert_same_rows(result_df, expected)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[column] + (left_char != right_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 3, 1_000])
def test_edit_distance_join_matches_brute_force(crowd):
    rng = random.Random(4)
    left, right = (
        [
            (rng.choice("xxy"), "".join(rng.choices("aab🏠", k=rng.randrange(10))))
            for _ in range(220)
        ]
        for _ in range(2)
    )
    expected = [
        (left_key, left_text, right_text, distance)
        for (left_key, left_text), (right_key, right_text) in itertools.product(
            set(left), set(right)
        )
        if left_key == right_key
        and (distance := edit_distance(left_text, right_text)) <= 2
    ]
    schema = "key STRING, text STRING"
    assert_same_rows(
        find_pairs_within_two_edits(
            create_df(left, schema), create_df(right, schema), ["key"], crowd
        ),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(100_000).selectExpr(
        "concat('ad/', id) AS url", "id < 50000 AS is_member"
    )
    result_df = with_bloom_test(
        urls_df, "url", build_bloom_filter(urls_df.filter("is_member"), "url"), "maybe"
    )
    positive_rates = dict(
        result_df.groupBy("is_member").agg(expr("avg(int(maybe))")).collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.01


@pytest.mark.parametrize("order", ["shuffled", "sorted"])
def test_frequent_values_are_within_error_bounds_regardless_of_input_order(order):
    rng = random.Random(6)
    values = [str(int(rng.paretovariate(0.4))) for _ in range(20_000)]
    df = create_df(
        [(value,) for value in (sorted(values) if order == "sorted" else values)],
        "url STRING",
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        frequent_values = collect_sorted_rows(find_frequent_values(df, "url", 0.005))
    estimates = defaultdict(int, {url: n_rows for url, n_rows, _ in frequent_values})
    assert {n_total for _, _, n_total in frequent_values} == {20_000}
    for value, count in Counter(values).items():
        assert (
            (count >= 100 and count - 100 <= estimates[value] <= count)
            if estimates[value]
            else count < 200
        )


def test_stages_run_in_priority_order_and_keep_first_reject_reason():
    stages = {
        30: make_validation_stage(
            too_long="length(word) < 3", no_note="note IS NOT NULL OR word = 'A'"
        ),
        20: make_cleaning_stage(word=(trim, upper)),
        25: make_validation_stage(no_word="word != 'NONE'"),
        10: make_optional_columns_stage("note", "word"),
    }
    validated_df = apply_stages(
        create_df([("  a  ",), ("b",), ("long",), ("none",), (None,)], "word STRING"),
        stages,
    )
    assert collect_sorted_rows(filter_accepted(validated_df)) == [("A", None)]
    reasons = dict(
        filter_rejected(validated_df).select("word", "reject_reason").collect()
    )
    assert reasons == {
        "B": "no_note",
        "LONG": "too_long",
        "NONE": "no_word",
        None: "no_word",
    }


def test_split_tables_preserve_duplicates_and_union_by_name():
    split_dfs = split_tables(
        create_df([(1, 2)] * 2, "a INT, b INT"), {"both": ["b", "a"], "one": ["a"]}
    )
    assert_same_rows(union_sources(*split_dfs.values()), [(2, 1), (None, 1)] * 2)
