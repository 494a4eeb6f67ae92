"""Graph contraction matches breadth-first search (BFS) depths and converges in few passes, even with small blocks."""

import random
from collections import defaultdict, deque
from itertools import pairwise

import pytest

from gleanery.operators import depths
from gleanery.plans.crawl.routes import find_reachable_pages
from tests.samples import make_page, make_results_html_b
from tests.support import assert_same_rows, create_df


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the edge count at the start of each contraction pass."""
    edge_counts = []
    original_contract = depths._contract

    def contract_spy(links, *args, **kwargs):
        edge_counts.append(links.count())
        return original_contract(links, *args, **kwargs)

    monkeypatch.setattr(depths, "_contract", contract_spy)
    return edge_counts


def assert_depths(
    graphs: dict[int, list], roots: list[tuple], block_links: int
) -> None:
    expected = []
    for graph, root in roots:
        adjacency = defaultdict(list)
        for source, target in graphs[graph]:
            adjacency[source].append(target)
        depth_by_node, queue = {root: 0}, deque([root])
        while queue:
            node = queue.popleft()
            queue += (unvisited := set(adjacency[node]) - depth_by_node.keys())
            depth_by_node |= dict.fromkeys(unvisited, depth_by_node[node] + 1)
        expected += [(graph, root, *node_depth) for node_depth in depth_by_node.items()]
    edge_rows = [
        (graph, *edge) for graph, graph_edges in graphs.items() for edge in graph_edges
    ]
    edges_df = create_df(edge_rows, "graph INT, source INT, target INT")
    assert_same_rows(
        depths.compute_shortest_depths(
            create_df(roots, "graph INT, root INT"), edges_df, block_links
        ),
        expected,
    )


def test_branching_chains_shrink_geometrically_per_pass(passes):
    nodes = random.Random(1).sample(range(10**6), 500)
    chain = list(pairwise(nodes))
    graphs = {
        1: chain,
        2: chain + list(zip(nodes, nodes[2:])),
        3: chain + [edge[::-1] for edge in chain],
        4: chain
        + [
            edge
            for source, target in chain
            for edge in ((source, -source), (-source, target))
        ],
    }
    assert_depths(graphs, [(graph, nodes[0]) for graph in graphs], block_links=40)
    assert 3 <= len(passes) <= 9
    assert all(current < 0.8 * previous for previous, current in pairwise(passes))


def test_depths_with_hubs_cycles_and_unreachable_nodes():
    rng = random.Random(2)
    hub_edges = [
        edge for n in range(10, 160) for edge in ((n, 0), (1, n + 200), (n + 200, 2))
    ]
    graphs = {
        1: [*hub_edges, (0, 1), (2, 3), (3, 0)],
        2: [(rng.randrange(60), rng.randrange(60)) for _ in range(90)],
    }
    assert_depths(
        graphs,
        [*((1, n) for n in range(10, 110)), (2, 0), (2, 7), (2, 99)],
        block_links=30,
    )


def test_500_page_search_with_two_links_per_page_takes_one_pass(passes):
    page_url = "https://b.example/list?ep={}".format
    pages = [
        make_page(
            2 * page_no + step,
            "results" if page_no else "start",
            page_url(page_no),
            html,
        )
        for page_no in range(500)
        for step in (1, 2)
        for html in [make_results_html_b(next_page=page_url(page_no + step))]
    ]
    expected = [
        (1, page_url(0), page_url(page_no), (page_no + 1) // 2, page_no < 500)
        for page_no in range(502)
    ]
    assert_same_rows(find_reachable_pages(create_df(pages, "fetched_pages")), expected)
    assert len(passes) == 1
