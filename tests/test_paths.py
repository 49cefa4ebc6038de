"""Tests for shortest path operators and their reports."""

import random
from collections import Counter
from itertools import islice, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from edgeloom.operators import backbone, dominators, landmarks, paths, reports, spanning
from edgeloom.operators import routes as route_choice
from edgeloom.plans import adjacency
from edgeloom.plans.sessions import get_isolated_session
from tests import brute_force
from tests.samples import (
    ROAD_LABELS,
    ROAD_EDGES,
    make_graph,
    generate_skewed_edges,
    make_id_df,
    collect_as_dict,
    generate_random_edges,
    record_plans,
    rows,
    table,
)
from tests.stages import recorded_stages

UNREACHABLE_ROUTE = (None, None, None)
VERTEX_ID_STRATEGY = st.integers(0, 7)


@pytest.fixture(scope="module", params=["10m", "-1"], ids=["small", "large"])
def either_plan(request, spark):
    """Return a session with broadcasting on or off, to cover the small- and large-graph plans."""
    return get_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    )


def test_cost_and_path_reports_use_vertex_labels(spark):
    graph = make_graph(spark, ROAD_EDGES, ids=range(1, 8))
    labels = table(spark, ROAD_LABELS, "id bigint, label string")
    costs = collect_as_dict(
        reports.cost_report(paths.shortest_path_costs(graph, 1), labels, 1)
    )
    assert [costs[vertex][2] for vertex in range(1, 8)] == [0, 4, 2, 9, 5, 20, None]
    assert costs[4][3] == "Minimum cost to get from A to D is 9"
    assert costs[7] == ("A", "7", None, None)

    routes = collect_as_dict(
        reports.path_report(paths.shortest_paths(graph, 1), labels, 1)
    )
    expected_paths = [
        "[A]",
        "[A,B]",
        "[A,C]",
        "[A,C,E,D]",
        "[A,C,E]",
        "[A,C,E,D,F]",
        None,
    ]
    assert [routes[vertex][2] for vertex in range(1, 8)] == expected_paths
    assert routes[4][4] == "Minimum path to get from A to D is [A,C,E,D] with cost 9"
    assert routes[7] == ("A", "7", None, None, None)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(
        st.tuples(VERTEX_ID_STRATEGY, VERTEX_ID_STRATEGY, st.integers(0, 2)),
        min_size=12,
        max_size=30,
    )
)
def test_shortest_paths_match_dijkstra_including_tie_breaks(either_plan, edges):
    expected = dict.fromkeys(range(8), UNREACHABLE_ROUTE) | brute_force.dijkstra_routes(
        edges, 0
    )
    assert (
        collect_as_dict(
            paths.shortest_paths(make_graph(either_plan, edges, ids=range(8)), 0)
        )
        == expected
    )


def test_ties_break_by_hop_count_then_numeric_path_order(either_plan):
    diamond = [(1, 10, 1), (1, 9, 1), (10, 2, 1), (9, 3, 1), (2, 4, 1), (3, 4, 1)]
    edges = [*diamond, (9, 5, 1), (1, 5, 2), (5, 6, 0), (6, 5, 0), (7, 5, 1)]
    routes = collect_as_dict(paths.shortest_paths(make_graph(either_plan, edges), 1))
    assert routes[4] == (3, 3, [1, 9, 3, 4])
    assert routes[6] == (2, 2, [1, 5, 6])
    assert routes[7] == UNREACHABLE_ROUTE


def test_large_graph_search_avoids_sort_aggregate_and_path_column(
    spark, nothing_is_small, monkeypatch
):
    plans = record_plans(monkeypatch, adjacency)
    loads = rows(paths.route_load(make_graph(spark, ROAD_EDGES), 1))
    assert loads == [
        (1, 2, 4, 1),
        (1, 3, 2, 4),
        (3, 5, 3, 3),
        (4, 6, 11, 1),
        (5, 4, 4, 2),
    ]
    search_plans = [plan for plan in plans if "weight" in plan and "cost" in plan]
    assert search_plans and not any(
        "SortAggregate" in plan or "path#" in plan for plan in search_plans
    )


def test_shortest_paths_with_long_chains_and_many_ties(
    spark, nothing_is_small, monkeypatch
):
    # Build a grid where every inner vertex has tied predecessors, and replace some edges with chains.
    rng = random.Random(3)
    vertex_ids = iter(rng.sample(range(1, 2000), 1999))
    edges = []
    grid = {(x, y): next(vertex_ids) for x in range(6) for y in range(6)} | {(0, 0): 0}
    for (x, y), vertex in grid.items():
        for target, num_intermediate in (
            (grid.get((x + 1, y)), 17 * (x == 2)),
            (grid.get((x, y + 1)), 0),
        ):
            chain = [
                vertex,
                *islice(vertex_ids, num_intermediate),
                target or next(vertex_ids),
            ]
            edges += [(src, dst, 1) for src, dst in pairwise(chain)]
    candidate_counts = []
    original_decide_forks = route_choice._decide_forks

    def spy_decide_forks(start, legs, count):
        candidate_counts.append(count)
        return original_decide_forks(start, legs, count)

    monkeypatch.setattr(route_choice, "_decide_forks", spy_decide_forks)
    graph = make_graph(spark, edges + edges[::5])
    expected = brute_force.dijkstra_routes(edges, 0)
    assert collect_as_dict(
        paths.shortest_paths(graph, 0)
    ) == expected and candidate_counts == [2 * 25]
    edge_loads = Counter(
        pair for *_, path in expected.values() for pair in pairwise(path)
    )
    assert rows(paths.route_load(graph, 0)) == sorted(
        (*pair, 1, n) for pair, n in edge_loads.items()
    )


def test_backbone_matches_brute_force_with_hubs_bridges_and_long_detours(spark):
    max_int = 2**31 - 1
    edges = generate_skewed_edges(5, vertices=20) + [
        (3, 100, max_int),
        (100, 101, max_int),
        (3, 101, max_int),
    ]
    edges += [
        (src + 100, dst + 100, w)
        for src, dst, w in generate_random_edges(6, 40, 100, max_weight=9)
    ]
    edges += [(n, n + 1, 1) for n in range(200, 210)] + [(200, 210, 11), (201, 210, 9)]
    backbone_df = backbone.route_backbone(make_graph(spark, edges).edges, hubs=2)
    assert rows(backbone_df) == brute_force.backbone(edges)


def test_bidirectional_detour_search_limits_shuffled_rows(spark):
    # Every source has an expensive edge to a target and reaches a large fan-out at two thirds of that cost.
    sources = range(100, 160)
    fan_out = range(1000, 1300)
    edges = (
        [(n, -n, 9) for n in sources]
        + [(n, 0, 6) for n in sources]
        + [(0, n, 1) for n in fan_out]
    )
    edges += [(1000, -n, n % 3) for n in sources[:9]]
    # The only selected hub is in a separate component.
    edges += [edge for n in range(2000, 2150) for edge in ((1, n, 1), (n, 1, 1))]
    with recorded_stages(spark) as stages:
        actual = rows(backbone.route_backbone(make_graph(spark, edges).edges, hubs=1))
    detour_costs = {(n, -n): 7 + n % 3 for n in sources[:9]}
    expected_costs = [
        (*edge, detour_costs.get(edge[:2], edge[2])) for edge in sorted(edges)
    ]
    assert actual == [(*row, row[2] == row[3]) for row in expected_costs]
    assert (
        max(stage.rows_shuffled for stage in stages) < len(sources) * len(fan_out) / 5
    )


def test_dominators_account_for_detours_far_from_source(spark, monkeypatch):
    monkeypatch.setattr(dominators, "STOPS_PER_MASK", 3)
    edges = [(n, n + 1) for n in range(10)] + [
        (2, 100),
        (100, 101),
        (101, 102),
        (102, 5),
    ]
    edges += [(8, 1), (6, 103), (103, 8), (200, 3), (7, 7)]
    dominators_df = dominators.single_points_of_failure(make_graph(spark, edges), 0)
    assert collect_as_dict(dominators_df) == brute_force.dominators(edges, 0)


def test_spanning_forest_with_long_path_and_tied_weights(spark):
    edges = [(n + 1, n, n) for n in range(100, 140)] + generate_random_edges(
        16, vertices=30, edges=70
    )
    forest = spanning.minimum_spanning_forest(make_graph(spark, edges).edges)
    assert rows(forest) == brute_force.spanning_forest(edges)


def test_shortest_paths_through_sharded_hub(spark, nothing_is_small):
    edges = generate_skewed_edges(3)
    routes = paths.shortest_paths(make_graph(spark, edges), 17)
    assert collect_as_dict(routes) == brute_force.dijkstra_routes(edges, 17)


def test_long_chain_of_max_int_weights_does_not_overflow(spark):
    weight = 2**31 - 1
    costs = paths.shortest_path_costs(
        make_graph(spark, [(n, n + 1, weight) for n in range(40)]), 0
    )
    assert collect_as_dict(costs) == {n: n * weight for n in range(41)}


def test_supports_string_ids_and_fractional_weights(spark):
    graph = make_graph(
        spark, [("a", "b", 0.5), ("b", "c", 0.25), ("a", "c", 1.0)], weight="double"
    )
    assert collect_as_dict(paths.shortest_paths(graph, "a"))["c"] == (
        0.75,
        2,
        ["a", "b", "c"],
    )


@pytest.mark.parametrize("weight", [-1.0, None, float("nan")])
def test_invalid_weight_raises_unless_dropped(spark, weight):
    graph = make_graph(spark, [(1, 2, weight), (1, 3, 0.0)], weight="double")
    with pytest.raises(PySparkException, match="edge 1 -> 2 has the weight"):
        paths.shortest_path_costs(graph, 1)
    assert rows(paths.drop_unusable_edges(graph).edges) == [(1, 3, 0.0)]


def test_unknown_source_raises_and_null_source_returns_null_costs(spark):
    graph = make_graph(spark, [(1, 2, 1)])
    with pytest.raises(ValueError, match="not a vertex"):
        paths.shortest_path_costs(graph, 5)
    assert collect_as_dict(paths.shortest_path_costs(graph, None)) == {1: None, 2: None}


def test_shortest_paths_resume_from_savepoint(spark, tmp_path):
    graph = make_graph(spark, ROAD_EDGES)
    runs = [
        paths.resumable_shortest_paths(graph, 1, str(tmp_path), stop_after=3)
        for _ in "12"
    ]
    assert runs[0] is None
    assert collect_as_dict(runs[1]) == brute_force.dijkstra_routes(ROAD_EDGES, 1)


def test_landmark_costs_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(landmarks, "ORIGINS_PER_BLOCK", 2)
    edges = generate_random_edges(4, vertices=8, edges=30)
    costs = landmarks.landmark_costs(
        make_graph(spark, edges), make_id_df(spark, [1, 1, 2, 5, 99])
    )
    assert rows(costs) == sorted(
        (origin, vertex, cost, hops)
        for origin in (1, 2, 5)
        for vertex, (cost, hops, _) in brute_force.dijkstra_routes(
            edges, origin
        ).items()
    )


def test_nearest_landmark_prefers_smaller_id_across_zero_weight_edge(spark):
    graph = make_graph(spark, [(1, 2, 0), (2, 3, 4), (4, 1, 1)])
    nearest = collect_as_dict(
        landmarks.nearest_landmark(graph, make_id_df(spark, [2, 1, 0]))
    )
    assert nearest == {1: (1, 0), 2: (1, 0), 3: (1, 4), 4: (None, None)}


def test_betweenness_matches_shortest_path_enumeration(spark):
    edges = [
        (0, 1, 1),
        (0, 1, 1),
        (0, 2, 1),
        (1, 3, 1),
        (2, 3, 1),
        (2, 4, 1),
        (3, 5, 0),
        (4, 5, 0),
    ]
    edges += [(5, 4, 0), (1, 2, 0), (6, 0, 2)]
    expected = Counter(dict.fromkeys(range(7), 0))
    for origin in (0, 1):
        simple_paths = frontier = [(0, (origin,))]
        while frontier:
            frontier = [
                (cost + weight, (*path, dst))
                for cost, path in frontier
                for src, dst, weight in edges
                if src == path[-1] and dst not in path
            ]
            simple_paths = simple_paths + frontier
        for target, (cost, hops, _) in brute_force.dijkstra_routes(
            edges, origin
        ).items():
            shortest_paths = {
                p
                for c, p in simple_paths
                if (c, len(p), p[-1]) == (cost, hops + 1, target)
            }
            for path in shortest_paths:
                expected.update(dict.fromkeys(path[1:-1], 1 / len(shortest_paths)))
    betweenness_df = landmarks.landmark_betweenness(
        make_graph(spark, edges), make_id_df(spark, [0, 1])
    )
    assert collect_as_dict(betweenness_df) == pytest.approx(dict(expected))
