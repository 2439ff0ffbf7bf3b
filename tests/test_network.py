"""Tests that check the graph algorithms against small reference implementations."""

import random

import numpy as np
import pytest

from compare import assert_same_rows, rows_of, read_shared_view, to_pandas
from tripflow.operators.communities import refine_communities
from tripflow.operators.graphs import page_rank, pointer_components, shortest_paths
from tripflow.queries import network
from tripflow.schemas import ROUTE
from tripflow.sources.literals import create_small_dataframe

EDGE_SCHEMA = "src string, dst string, weight double"


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[node_index[src], node_index[dst]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def modularity(edges, community_by_node):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight
        for src, dst, weight in edges
        if community_by_node[src] == community_by_node[dst]
    )
    community_degrees = dict.fromkeys(community_by_node.values(), 0)
    for src, dst, weight in edges:
        community_degrees[community_by_node[src]] += weight
        community_degrees[community_by_node[dst]] += weight
    return internal_weight / total_weight - sum(
        (degree / total_weight / 2) ** 2 for degree in community_degrees.values()
    )


def count_rides_by_route(data_dir):
    return [
        (*route, rides)
        for route, rides in read_shared_view(data_dir, "area_trips")
        .groupby(list(ROUTE))
        .size()
        .items()
    ]


def test_flow_rank_matches_exact_page_rank(spark, any_data):
    assert dict(rows_of(network.zip_flow_rank(spark, any_data))) == pytest.approx(
        exact_page_rank(count_rides_by_route(any_data)), rel=1e-4
    )


def test_page_rank_handles_dangling_nodes_and_rank_sink(spark):
    edges = [
        ("a", "b", 3.0),
        ("a", "end", 1.0),
        ("b", "x", 1.0),
        ("x", "y", 1.0),
        ("y", "x", 9.0),
        ("c", "a", 2.0),
    ]
    assert dict(
        rows_of(page_rank(create_small_dataframe(spark, edges, EDGE_SCHEMA)))
    ) == pytest.approx(exact_page_rank(edges), rel=1e-4)


def test_shortest_paths_prefers_cheaper_multi_hop_path_over_direct_edge(spark):
    chain = [(f"n{step}", f"n{step + 1}", 1.0) for step in range(9)]
    edges_df = create_small_dataframe(
        spark,
        [*chain, ("n0", "n9", 9.5), ("n9", "n0", 1.0), ("island", "n0", 1.0)],
        EDGE_SCHEMA,
    )
    distances_df = shortest_paths(
        edges_df, create_small_dataframe(spark, [("n0",)], "node string")
    )
    assert_same_rows(distances_df, [(f"n{step}", float(step)) for step in range(10)])


def test_pointer_components_handles_chains_cycles_and_isolated_nodes(spark):
    chain = [(node, min(node + 1, 69)) for node in range(70)]
    cycle_with_tail = [(100, 103), (101, 102), (102, 103), (103, 104), (104, 102)]
    components_df = pointer_components(
        create_small_dataframe(
            spark, [*chain, *cycle_with_tail, (200, 200)], "node int, next int"
        )
    )
    expected = (
        [(node, 0, 70) for node in range(70)]
        + [(node, 100, 5) for node in range(100, 105)]
        + [(200, 200, 1)]
    )
    assert_same_rows(components_df, expected)


def test_flow_communities_have_higher_modularity_than_districts(spark, any_data):
    edges = count_rides_by_route(any_data)
    communities = to_pandas(network.zip_flow_communities(spark, any_data)).set_index(
        "zip"
    )
    weighted_degrees = {zip_code: 0 for edge in edges for zip_code in edge[:2]}
    for src, dst, rides in edges:
        weighted_degrees[src] += rides
        weighted_degrees[dst] += rides
    assert (
        communities.index.is_unique
        and communities.trip_ends.to_dict() == weighted_degrees
    )
    assert all(
        label == members.index.min()
        for label, members in communities.groupby("community")
    )
    areas = read_shared_view(any_data, "zip_areas")
    districts = dict(zip(areas.zip, areas.district.fillna(areas.zip), strict=True))
    assert modularity(edges, communities.community.to_dict()) > modularity(
        edges, districts
    )


def test_no_node_move_or_merge_improves_modularity_after_refinement(spark):
    # A ring of many small cliques is merged over several levels, a few neighbours at a time.
    edges = [
        (f"{clique}:{a}", f"{clique}:{b}", 1.0)
        for clique in range(40)
        for a, b in ((0, 1), (1, 2), (0, 2))
    ]
    edges += [
        (f"{clique}:2", f"{(clique + 1) % 40}:0", 1.0 + clique % 7 / 4)
        for clique in range(40)
    ]
    singletons_df = create_small_dataframe(
        spark,
        [(node, node) for node in {e[0] for e in edges}],
        "node string, community string",
    )
    labels = dict(
        rows_of(
            refine_communities(
                create_small_dataframe(spark, edges, EDGE_SCHEMA), singletons_df
            )
        )
    )
    upper_bound = modularity(edges, labels) + 1e-9
    for node, neighbour in [
        pair for src, dst, _ in edges for pair in ((src, dst), (dst, src))
    ]:
        assert modularity(edges, labels | {node: labels[neighbour]}) <= upper_bound
        assert (
            modularity(
                edges,
                {
                    n: labels[neighbour] if c == labels[node] else c
                    for n, c in labels.items()
                },
            )
            <= upper_bound
        )


def test_planted_communities_are_recovered_from_random_initial_labels(spark):
    rng = random.Random(5)
    true_labels = {f"{group}{member}": group for group in "abc" for member in range(8)}
    edges = [
        (x, y, 20.0 if true_labels[x] == true_labels[y] else 1.0)
        for x in true_labels
        for y in true_labels
        if x < y
    ]
    initial_labels_df = create_small_dataframe(
        spark,
        [(node, rng.choice("uvwxyz")) for node in true_labels],
        "node string, community string",
    )
    labels = dict(
        rows_of(
            refine_communities(
                create_small_dataframe(spark, edges, EDGE_SCHEMA), initial_labels_df
            )
        )
    )
    assert modularity(edges, labels) == pytest.approx(modularity(edges, true_labels))
