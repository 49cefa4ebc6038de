"""Pure-Python reference implementations of the built-in queries, using the same input tables.

Each function is named after its query and uses the DuckDB connection only to read the tables.
"""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import regex

from tests import brute_force

DAMPING_FACTORS = [Decimal(percent) / 100 for percent in range(70, 100, 5)]


def _table(database, name: str) -> list[tuple]:
    return database.sql(f"FROM {name}").fetchall()


def _load_link_graph(database, links=None) -> tuple[set, list]:
    ids = {vertex for vertex, _ in _table(database, "articles")} - {None}
    return ids, [
        pair for pair in links or _table(database, "links") if set(pair) <= ids
    ]


def _load_weighted_graph(database) -> tuple[set, list, int]:
    """Return the vertex IDs, the arcs with non-null, non-negative weights, and the source vertex."""
    arcs = _table(database, "arcs")
    node_ids = {vertex for vertex, _ in _table(database, "nodes")}
    valid_arcs = [arc for arc in arcs if arc[2] is not None and arc[2] >= 0]
    return (
        node_ids | {endpoint for arc in arcs for endpoint in arc[:2]},
        valid_arcs,
        min(node_ids),
    )


def _compute_shortest_path_costs(arcs, source) -> dict:
    return {
        vertex: route[0]
        for vertex, route in brute_force.dijkstra_routes(arcs, source).items()
    }


def _sort_by_score_desc(scores: dict) -> list:
    return sorted(scores, key=lambda vertex: (-round(scores[vertex], 9), vertex))


def _find_max_in_degree_vertex(ids, edges):
    return _sort_by_score_desc(
        dict.fromkeys(ids, 0) | Counter(dst for _, dst in edges)
    )[0]


def _run_power_iteration(arcs, reset_vector: dict) -> dict:
    """Run 11 PageRank iterations with ``reset_vector`` as both the initial and teleport vector.

    Ranks are rescaled to the sum of ``reset_vector``. Unreached vertices are omitted.
    """
    out_weights, ranks = Counter(), reset_vector
    for src, _, weight in arcs:
        out_weights[src] += weight
    for _ in range(11):
        prev_ranks, ranks = ranks, Counter(
            {vertex: 0.15 * value for vertex, value in reset_vector.items()}
        )
        for src, dst, weight in arcs:
            if src in prev_ranks:
                ranks[dst] += 0.85 * prev_ranks[src] * weight / out_weights[src]
    scale = sum(reset_vector.values()) / ranks.total()
    return {vertex: rank * scale for vertex, rank in ranks.items()}


def _compute_rank_positions(database) -> dict:
    ids, edges = _load_link_graph(database)
    rankings = {
        d: _sort_by_score_desc(brute_force.page_ranks(ids, edges, 11, float(d)))
        for d in DAMPING_FACTORS
    }
    return {
        d: {vertex: n for n, vertex in enumerate(ranking, 1)}
        for d, ranking in rankings.items()
    }


def round_trip_costs(database):
    ids, arcs, source = _load_weighted_graph(database)
    outbound = _compute_shortest_path_costs(arcs, source)
    inbound = _compute_shortest_path_costs([(b, a, w) for a, b, w in arcs], source)
    round_trip = {
        vertex: outbound[vertex] + inbound[vertex]
        for vertex in outbound.keys() & inbound.keys()
    }
    return [
        (vertex, outbound.get(vertex), inbound.get(vertex), round_trip.get(vertex))
        for vertex in ids
    ]


def hop_limited_costs(database):
    _, arcs, source = _load_weighted_graph(database)
    layered_arcs = [((n, a), (n + 1, b), w) for a, b, w in arcs for n in range(5)]
    layered_arcs += [((n, source), (n + 1, source), 0) for n in range(5)]
    return [
        (*hop_vertex, cost)
        for hop_vertex, cost in _compute_shortest_path_costs(
            layered_arcs, (0, source)
        ).items()
        if hop_vertex[0]
    ]


def reroute_after_outage(database):
    _, arcs, source = _load_weighted_graph(database)
    failed_ids = {vertex for (vertex,) in _table(database, "landmarks")} - {source}
    outage_costs = _compute_shortest_path_costs(
        [arc for arc in arcs if not failed_ids & set(arc[:2])], source
    )
    return [
        (v, cost, outage_costs.get(v))
        for v, cost in _compute_shortest_path_costs(arcs, source).items()
        - outage_costs.items()
    ]


def route_load(database):
    _, arcs, source = _load_weighted_graph(database)
    routes = brute_force.dijkstra_routes(arcs, source).values()
    min_weights = {(a, b): weight for a, b, weight in sorted(arcs, reverse=True)}
    edge_counts = Counter(edge for _, _, path in routes for edge in zip(path, path[1:]))
    return [(*edge, min_weights[edge], count) for edge, count in edge_counts.items()]


def single_points_of_failure(database):
    _, arcs, source = _load_weighted_graph(database)
    return [
        (vertex, *row) for vertex, row in brute_force.dominators(arcs, source).items()
    ]


def minimum_spanning_forest(database):
    return brute_force.spanning_forest(_load_weighted_graph(database)[1])


def route_backbone_job(database):
    return brute_force.backbone(_load_weighted_graph(database)[1])


def influence_seeds(database):
    ids = {person for person, *_ in _table(database, "people")} - {None}
    rows = _table(database, "relationships")
    follows = [
        (src, dst) for src, dst, kind in rows if kind == "follow" and {src, dst} <= ids
    ]
    return brute_force.greedy_seeds(ids, follows)


def click_depth(database):
    ids, edges = _load_link_graph(database)
    depths = _compute_shortest_path_costs(
        [(*edge, 1) for edge in edges], _find_max_in_degree_vertex(ids, edges)
    )
    parents = {}
    for src, dst in sorted(edges):
        if src in depths and depths[src] + 1 == depths[dst]:
            parents.setdefault(dst, src)
    return [(vertex, depths.get(vertex), parents.get(vertex)) for vertex in ids]


def bow_tie_rank_shares(database):
    ids, edges = _load_link_graph(database)
    pivot = _find_max_in_degree_vertex(ids, edges)
    ranks = brute_force.page_ranks(ids, edges)
    descendants = brute_force.reachable(pivot, brute_force.successors(edges))
    ancestors = brute_force.reachable(
        pivot, brute_force.successors(edge[::-1] for edge in edges)
    )
    weak_component = brute_force.reachable(pivot, brute_force.neighbours(edges))
    regions = {
        "core": ancestors & descendants,
        "in": ancestors - descendants,
        "out": descendants - ancestors,
    }
    regions |= {
        "fringe": weak_component - ancestors - descendants,
        "island": ids - weak_component,
    }
    return [
        (region, len(members), sum(map(ranks.get, members)) / len(ids))
        for region, members in regions.items()
        if members
    ]


def rank_contributors(database):
    ids, edges = _load_link_graph(database)
    ranks = brute_force.page_ranks(ids, edges)
    out_degree = Counter(src for src, _ in edges)
    contributions = defaultdict(Counter)
    for src, dst in edges:
        contributions[dst][src] += ranks[src] / out_degree[src]
    return [
        (vertex, position, src, shares[src])
        for vertex, shares in contributions.items()
        for position, src in enumerate(_sort_by_score_desc(shares)[:3], 1)
    ]


def weighted_pagerank(database):
    ids, arcs, _ = _load_weighted_graph(database)
    return _run_power_iteration(
        [arc for arc in arcs if arc[2]], dict.fromkeys(ids, 1)
    ).items()


def personalized_pagerank(database):
    arcs = [(src, dst, 1) for src, dst, _ in _table(database, "arcs")]
    origins = _load_weighted_graph(database)[0] & {
        v for (v,) in _table(database, "landmarks")
    }
    return [
        (origin, *row)
        for origin in origins
        for row in _run_power_iteration(arcs, {origin: 1}).items()
    ]


def hubs_and_authorities(database):
    ids, edges = _load_link_graph(database)
    hubs = Counter(ids)
    for _ in range(11):
        authorities = Counter()
        for src, dst in edges:
            authorities[dst] += hubs[src]
        hubs = Counter()
        for src, dst in edges:
            hubs[src] += authorities[dst]
    return [
        (v, hubs[v] / hubs.total(), authorities[v] / authorities.total()) for v in ids
    ]


def damping_position_shift(database):
    by_damping = _compute_rank_positions(database)
    by_vertex = {
        v: [ranking[v] for ranking in by_damping.values()]
        for v in by_damping[DAMPING_FACTORS[0]]
    }
    return [
        (v, by_damping[Decimal("0.85")][v], min(positions), max(positions))
        for v, positions in by_vertex.items()
    ]


def damping_rank_agreement(database):
    return [
        (
            damping_a,
            damping_b,
            statistics.correlation(
                list(positions_a.values()),
                [positions_b[vertex] for vertex in positions_a],
            ),
            sum(
                max(positions_a[vertex], positions_b[vertex]) <= 10
                for vertex in positions_a
            ),
        )
        for (damping_a, positions_a), (damping_b, positions_b) in combinations(
            _compute_rank_positions(database).items(), 2
        )
    ]


def stream_top_ranked(database):
    is_active = dict.fromkeys(_table(database, "links"), True)
    ordered_changes_sql = (
        "(SELECT op, src, dst FROM link_changes ORDER BY changed_at, change_id)"
    )
    for op, *pair in _table(database, ordered_changes_sql):
        if op in ("add", "remove"):
            is_active[tuple(pair)] = op == "add"
    ranks = brute_force.page_ranks(
        *_load_link_graph(database, list(filter(is_active.get, is_active)))
    )
    return [
        (n, vertex, ranks[vertex])
        for n, vertex in enumerate(_sort_by_score_desc(ranks)[:10], 1)
    ]


def title_search_job(database):
    ranks = brute_force.page_ranks(*_load_link_graph(database))
    inverted_index = defaultdict(dict)
    for vertex, name in _table(database, "articles WHERE id IS NOT NULL"):
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", name or ""):
            inverted_index[word.lower()][vertex] = ranks[vertex]
    return [
        (word, position, vertex, postings[vertex], len(postings))
        for word, postings in inverted_index.items()
        for position, vertex in enumerate(_sort_by_score_desc(postings)[:10], 1)
    ]
