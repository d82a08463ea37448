import random
from collections import Counter

import numpy as np
import pytest

from tests.support import collect_records, run_sql, collect_sorted_tuples
from zonelytics.analytics.flows import (
    fastest_zone_paths,
    zone_flow_communities,
    zone_flow_rank,
)
from zonelytics.analytics.sql import ROUTED_TRIPS_SQL
from zonelytics.operators.communities import modularity_communities
from zonelytics.operators.components import connected_components
from zonelytics.operators.graphs import pagerank, shortest_paths
from zonelytics.sources.datasets import create_local_dataframe

# Includes a self-loop, a sink node, a source node, and two equal-cost shortest paths from 1 to 4.
EDGES = [
    (1, 2, 5),
    (2, 3, 5),
    (3, 4, 5),
    (1, 3, 10),
    (1, 4, 99),
    (3, 1, 1),
    (2, 2, 7),
    (-7, 1, 2),
]


def make_edges_df(spark, edges):
    return create_local_dataframe(spark, edges, "src bigint, dst bigint, weight bigint")


def routes(data_dir, weight_expr, condition="true"):
    sql = f"SELECT pickup_zone_id, dropoff_zone_id, {weight_expr} FROM ({ROUTED_TRIPS_SQL}) WHERE {condition} GROUP BY 1, 2"
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def solve_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[nodes.index(dst), nodes.index(src)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def floyd_warshall(edges):
    min_costs = {(src, dst): (weight, 1) for src, dst, weight in edges if src != dst}
    for via in {edge[0] for edge in edges}:
        incoming = [(src, cost) for (src, dst), cost in min_costs.items() if dst == via]
        outgoing = [(dst, cost) for (src, dst), cost in min_costs.items() if src == via]
        for src, in_cost in incoming:
            for dst, out_cost in outgoing:
                candidate_cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                if src != dst:
                    min_costs[src, dst] = min(
                        candidate_cost, min_costs.get((src, dst), candidate_cost)
                    )
    return sorted((*pair, *cost) for pair, cost in min_costs.items())


def modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    community_degrees = Counter()
    for src, dst, weight in edges:
        community_degrees[community_by_node[src]] += weight
        community_degrees[community_by_node[dst]] += weight
    internal_weight = sum(
        weight
        for src, dst, weight in edges
        if community_by_node[src] == community_by_node[dst]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )


def test_pagerank_matches_linear_system_solution(spark):
    scores_df = pagerank(make_edges_df(spark, EDGES), damping=0.5, tolerance=1e-7)
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        solve_pagerank(EDGES, 0.5), abs=1e-7
    )


def test_shortest_paths_break_ties_by_hop_count(spark, either_join):
    paths = collect_sorted_tuples(shortest_paths(make_edges_df(spark, EDGES)))
    assert paths == floyd_warshall(EDGES)
    assert (1, 4, 15, 2) in paths


def test_connected_components_handle_long_chains(spark, either_join):
    chain = random.Random(5).sample(range(100, 140), 40)
    edges = [(a, b, 1) for a, b in zip(chain, chain[1:])] + [(7, 7, 1), (3, -2, 1)]
    expected = {7: 7, 3: -2, -2: -2, **dict.fromkeys(chain, 100)}
    assert (
        dict(collect_sorted_tuples(connected_components(make_edges_df(spark, edges))))
        == expected
    )


def test_community_detection_recovers_planted_cliques(spark):
    clique_edges = [(a, b, 10) for a in range(12) for b in range(a) if a // 4 == b // 4]
    communities_df = modularity_communities(
        make_edges_df(spark, clique_edges + [(0, 5, 1), (6, 9, 1), (11, 1, 1)])
    )
    assert collect_sorted_tuples(communities_df) == [
        (node, node // 4 * 4) for node in range(12)
    ]


@pytest.mark.parametrize(
    "algorithm",
    [pagerank, shortest_paths, connected_components, modularity_communities],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert collect_sorted_tuples(algorithm(make_edges_df(spark, []))) == []


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_zone_ranks_match_linear_system_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = routes(data_dir, "count(*)")
    ranks = collect_records(zone_flow_rank(spark, data_dir))
    assert {row["zone_id"]: row["score"] for row in ranks} == pytest.approx(
        solve_pagerank(edges, 0.85), abs=1e-11
    )
    for row in ranks:
        assert row["trips_out"] == sum(
            trip_count for src, _, trip_count in edges if src == row["zone_id"]
        )
        assert row["trips_in"] == sum(
            trip_count for _, dst, trip_count in edges if dst == row["zone_id"]
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_zone_paths_match_floyd_warshall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    durations = routes(data_dir, "list(seconds ORDER BY seconds)", "seconds > 0")
    edges = [
        (src, dst, seconds[(len(seconds) - 1) // 2])
        for src, dst, seconds in durations
        if len(seconds) >= 3
    ]
    assert collect_sorted_tuples(fastest_zone_paths(spark, data_dir)) == floyd_warshall(
        edges
    )


def test_zone_communities_have_higher_modularity_than_boroughs(spark, data_dir):
    edges = routes(data_dir, "count(*)", "pickup_zone_id <> dropoff_zone_id")
    rows = collect_sorted_tuples(zone_flow_communities(spark, data_dir))
    borough_by_zone, community_by_zone = (
        {row[0]: row[column] for row in rows} for column in (1, 3)
    )
    assert modularity(edges, community_by_zone) >= max(
        0, 1.1 * modularity(edges, borough_by_zone)
    )
    assert all(
        community <= node and community_by_zone[community] == community
        for node, community in community_by_zone.items()
    )
    assert sum(row[2] for row in rows) == 2 * sum(edge[2] for edge in edges)
    assert rows == collect_sorted_tuples(zone_flow_communities(spark, data_dir))
