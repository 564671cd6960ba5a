"""Test the graph algorithms against single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from spokeline.graph.components import connected_components
from spokeline.plans import network
from spokeline.queries import reports
from tests.support import (
    query_with_shared_terms,
    make_dataframe,
    make_trip_load,
    collect_sorted_rows,
    make_trip,
)

ROUTES_SQL = """
    SELECT fromStation, toStation, count(*), list_sort(list(durationSec))[(count(*) + 1) // 2]
    FROM valid_trips WHERE has_route GROUP BY fromStation, toStation
"""
IGNORED_TRIPS = [
    make_trip(origin="Ghost", duration="-1"),
    make_trip(origin="Ghost", end=" "),
    {},
]


def make_trips_from_edges(spark, edges):
    trips = [
        make_trip(origin=src, end=dst)
        for src, dst, weight in edges
        for _ in range(weight)
    ]
    return make_trip_load(spark, trips + IGNORED_TRIPS)


def solve_pagerank(edges):
    index = {
        name: n for n, name in enumerate({name for edge in edges for name in edge[:2]})
    }
    transitions = np.zeros((len(index), len(index)))
    for src, dst, weight, *_ in edges:
        transitions[index[src], index[dst]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(index, np.linalg.solve(np.eye(len(index)) - 0.85 * transitions.T, teleport))
    )


def modularity(edges, community):
    total_weight = sum(edge[2] for edge in edges)
    volumes = Counter()
    internal_weight = 0
    for src, dst, weight, *_ in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
        internal_weight += weight * (community[src] == community[dst])
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_pagerank_handles_dangling_nodes_and_self_loops(spark):
    edges = [
        ("a", "b", 3),
        ("a", "a", 2),
        ("b", "\U0001f6b2", 1),
        ("c", "a", 1),
        ("b", "a ", 1),
    ]
    scores = dict(
        collect_sorted_rows(
            network.station_pagerank(make_trips_from_edges(spark, edges))
        )
    )
    assert scores == pytest.approx(solve_pagerank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_matches_exact_solution_on_dataset(spark, data_dir):
    scores = dict(collect_sorted_rows(reports.station_flow_rank(spark, data_dir)))
    assert scores == pytest.approx(
        solve_pagerank(query_with_shared_terms(data_dir, ROUTES_SQL)), rel=0.001
    )


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (201, 200), (200, 201), (200, 202), (300, 300)]
    result = collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "src INT, dst INT"))
    )
    assert result == [(node, 0) for node in range(100)] + [
        (200, 200),
        (201, 200),
        (202, 200),
    ]


def test_identity_groups_treat_ids_and_names_as_distinct_nodes(spark):
    id_name_pairs = [
        ("9", "Old"),
        ("9", "New"),
        ("10", "New"),
        ("New", "9"),
        ("11", " "),
    ]
    trips_df = make_trip_load(
        spark,
        [
            make_trip(origin=name, from_station_id=station_id)
            for station_id, name in id_name_pairs
        ],
    )
    assert collect_sorted_rows(network.identity_groups(trips_df)) == [
        ("10", "New", "10", "New", 3),
        ("9", "New", "10", "New", 3),
        ("9", "Old", "10", "New", 3),
        ("New", "9", "New", "9", 1),
    ]


def test_ride_times_use_shortest_paths_and_skip_unreachable_stations(spark):
    edges = [
        ("B", "far", "100"),
        ("B", "far", "900"),
        ("B", "near", "10"),
        ("near", "next", "0"),
    ]
    edges += [("next", "near", "0"), ("next", "far", "5"), *[("a", "B", "1")] * 3]
    trips_df = make_trip_load(
        spark,
        [
            make_trip(duration=duration, origin=src, end=dst)
            for src, dst, duration in edges
        ],
    )
    assert collect_sorted_rows(network.ride_times_from_busiest(trips_df)) == [
        ("B", "B", 0),
        ("far", "B", 15),
        ("near", "B", 10),
        ("next", "B", 10),
    ]


def test_ride_times_match_dijkstra_on_dataset(spark, data_dir):
    departures = Counter()
    adjacency = defaultdict(list)
    for src, dst, trip_count, median in query_with_shared_terms(data_dir, ROUTES_SQL):
        departures[src] += trip_count
        adjacency[src].append((median, dst))
    ((source, _),) = departures.most_common(1)
    distances, queue = {}, [(0.0, source)]
    while queue:
        seconds, station = heapq.heappop(queue)
        if station not in distances:
            distances[station] = seconds
            for median, dst in adjacency[station]:
                heapq.heappush(queue, (seconds + median, dst))
    expected = sorted(
        (station, source, seconds) for station, seconds in distances.items()
    )
    assert (
        collect_sorted_rows(reports.ride_times_from_busiest_station(spark, data_dir))
        == expected
    )


def test_service_areas_have_near_optimal_modularity(spark):
    rng = random.Random(4)
    names = ["B", "a", "a ", "c", "d", "e", "f"]
    edges = [(*rng.sample(names, 2), rng.randint(1, 9)) for _ in range(10)]
    edges.append(("\uff5e", "\U0001f6b2", 1))
    nodes = sorted({name for edge in edges for name in edge[:2]})
    assignments = product(*[range(size + 1) for size in range(len(nodes))])
    max_modularity = max(
        modularity(edges, dict(zip(nodes, labels))) for labels in assignments
    )

    areas = collect_sorted_rows(
        network.service_areas(
            make_trips_from_edges(spark, [*edges, ("Loop", "Loop", 5)])
        )
    )

    community = {station: name for station, name, _ in areas}
    assert sorted(community) == nodes
    assert modularity(edges, community) >= 0.9 * max_modularity
    assert ("\uff5e", "\U0001f6b2", 2) in areas
    assert all(size == list(community.values()).count(name) for _, name, size in areas)


def test_service_area_modularity_is_close_to_local_search_on_dataset(spark, data_dir):
    edges = [
        edge
        for edge in query_with_shared_terms(data_dir, ROUTES_SQL)
        if edge[0] != edge[1]
    ]
    index = {
        name: n
        for n, name in enumerate(
            sorted({endpoint for edge in edges for endpoint in edge[:2]})
        )
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, trip_count, _ in edges:
        weights[index[src], index[dst]] += trip_count
    weights += weights.T
    modularity_matrix = (
        weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    )
    np.fill_diagonal(modularity_matrix, 0)
    rng = np.random.default_rng(0)
    baseline_scores = []
    for _ in range(10):
        labels = np.arange(len(index))
        for node in rng.integers(len(index), size=30 * len(index)):
            labels[node] = np.bincount(
                labels, modularity_matrix[node], len(index)
            ).argmax()
        baseline_scores.append(modularity(edges, dict(zip(index, labels))))

    areas = collect_sorted_rows(reports.station_communities(spark, data_dir))
    assert modularity(
        edges, {station: name for station, name, _ in areas}
    ) >= 0.95 * max(baseline_scores)
